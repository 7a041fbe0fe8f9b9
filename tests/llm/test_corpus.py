"""Corpus operators on small rows built here, odd ones included. All texts, labels
and credentials are made up for the tests."""

import os
import random
from itertools import combinations
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import masked_lm
from strata.llm.decontaminate import find_leaks, without_leaks
from strata.llm.jaccard import jaccard_components, one_per_group
from strata.llm.licenses import scan_licenses
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.mixing import mix_sources
from strata.llm.quality import score_quality
from strata.llm.secrets import Novelty, find_secrets, scan_secrets
from strata.llm.sharding import assign_shards
from strata.llm.toxicity import ToxicityModel, marginals, score_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, label string, node string, hash int"
VOCABULARY = [a + b for a in "bcdfghklmnprst" for b in ("a", "eno", "iru", "oma", "ulit")]


def prose(seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) for _ in range(n))


def frame(spark, rows):
    """Rows of (id, text, source), with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, None, 7, "x", "y", 3) for i, t, s in rows], COLUMNS)


def odd_rows():
    base = prose(1).split()
    near = [" ".join(base[:k] + ["zzz"] + base[k + 1:]) for k in (10, 40)]
    return [(1, " ".join(base), "a"), (2, near[0], "a"), (3, near[1], "b"), (4, " ".join(base), None), (5, None, "b"), (6, "", "a"),
            (7, " \n\t", None), (8, "one two", "c"), (9, "one two", "c"), (9, "one two", "c"), (None, prose(2), "c"),
            (10, prose(3, 6000), "b"), (11, prose(4), "a")]


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_jaccard_components_match_brute_force(spark, n, percent):
    pick = random.Random(n)
    rows = odd_rows()
    for group in range(6):  # chains of copies that drift apart
        words = prose(50 + group, 60 + 40 * group).split()
        for i in range(8):
            words = list(words)
            words[pick.randrange(len(words))] = pick.choice(VOCABULARY)
            rows.append((100 + 10 * group + i, " ".join(words), "a"))
    sets = []
    for _, t, _ in rows:
        w = (t or "").split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((repr(r[0]), len(s), repr(first[g]), k) for r, s, g, k in zip(rows, sets, group, links))
    found = jaccard_components(frame(spark, rows), n, percent).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id), r.n_links) for r in found) == want


def test_one_of_each_group_stays(spark):
    kept = one_per_group(frame(spark, odd_rows()))
    assert kept.columns == frame(spark, []).columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted(map(repr, [1, 5, 6, 7, 8, None, 10, 11]))


def test_field_marginals_match_enumeration():
    scores, trans = np.array([0.4, -1.0, 2.0, 0.3, -0.2]), np.array([0.5, -0.3, 0.1, 0.8])
    p, _ = marginals(scores, np.array([0, 3]), trans)
    for a, b in ((0, 3), (3, 5)):
        weight = {}
        for code in range(2 ** (b - a)):
            y = [code >> i & 1 for i in range(b - a)]
            weight[tuple(y)] = np.exp(sum(s * v for s, v in zip(scores[a:b], y)) + sum(trans[2 * u + v] for u, v in zip(y, y[1:])))
        for i in range(b - a):
            assert p[a + i] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / sum(weight.values()))


def test_toxicity_of_held_out_texts(spark):
    toxic = [f"{prose(i, 20)} {w} {prose(i + 500, 20)}" for i in range(60) for w in (("blargon", "snorfic")[i % 2],)]
    model = ToxicityModel().fit(toxic[:40] + [prose(i + 900, 40) for i in range(80)], [1] * 40 + [0] * 80)
    rows = [(i, t, None) for i, t in enumerate(toxic[40:] + [prose(i + 2000, 40) for i in range(20)])] + [(90, None, ""), (91, "", "")]
    found = {r.doc_id: r for r in score_toxicity(frame(spark, rows), model).collect()}
    assert all(found[i].toxicity >= 0.5 for i in range(20)) and all(found[i].toxicity < 0.5 for i in [*range(20, 40), 90, 91])
    span = found[0].toxic_spans[0]
    assert rows[0][1][span.start:span.end] == "blargon"


def test_leaks_with_other_values_and_inconsistent_slots(spark):
    item = "yesterday the farmer Tom sold 12 apples to his friend and then Tom kept 12 apples for the long winter at home"
    changed = item.replace("Tom", "Ann").replace("12", "30")
    broken = changed.replace("kept 30", "kept 31")  # the item repeats its number, this text does not
    rows = [(1, f"{prose(1)}. {item}. {prose(2)}", ""), (2, f"{prose(3)}. {changed}", ""), (3, f"{prose(3)}. {broken}", ""),
            (4, prose(5), ""), (5, None, ""), (6, "", ""), (None, item, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = find_leaks(frame(spark, rows), bench).collect()
    assert {(r.doc_id, r.item_id, r.new_values) for r in found} == {(1, 7, False), (2, 7, True), (None, 7, False)}
    assert {r.doc_id for r in without_leaks(frame(spark, rows), bench).collect()} == {3, 4, 5, 6}


def test_leaks_are_checked_by_occurrence(spark):
    numbers = "add up the numbers 3 14 15 92 65 35 89 79 32 38 46 and write the sum below"
    sale = "the shop sold 3 red pens and then 5 blue pens to a class that needed them"
    other, equal = sale.replace("3", "8").replace("5", "9"), sale.replace("3", "4").replace("5", "4")
    rows = [(1, numbers, ""), (2, f"{sale}. {prose(1)}. {other}", ""), (3, f"{other}. {prose(2)}. {equal}", ""), (4, equal, ""),
            (5, " ".join(map(str, range(100, 140))), "")]
    bench = spark.createDataFrame([(1, numbers), (2, sale)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.new_values) for r in find_leaks(frame(spark, rows), bench).collect()}
    assert found == {(1, 1, False), (2, 2, False), (3, 2, True), (4, 2, True)}


def test_short_questions_leak_with_their_own_values(spark):
    question = "What is the capital of France?"
    rows = [(1, f"{prose(1)}. {question} {prose(2)}", ""), (2, f"{prose(1)}. {question.replace('France', 'Spain')}", ""), (3, question, ""),
            (4, "What is the capital", ""), (5, "Oh yes", "")]
    bench = spark.createDataFrame([(1, question), (2, "Oh yes")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, rows), bench).collect()} == {(1, 1), (3, 1)}


def test_license_phrases_and_notices(spark):
    rows = [(1, "Released under the MIT  License.\nmit-license", ""), (2, "Under CC BY-NC 4.0, licensed", ""), (3, None, ""), (4, "", ""),
            (5, "version 2.0 of the Mozilla Public License", ""), (6, "summit license", "")]
    found = {r.doc_id: r for r in scan_licenses(frame(spark, rows)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 3, 5, "mit")
    assert found[2].base_labels == "cc-by" and found[2].labels == "cc-by,cc-by-nc"
    assert (found[5].base_labels, found[5].labels) == ("", "mpl-2.0") and found[5].score == 1
    assert all((found[i].n_base, found[i].labels, found[i].first_word, found[i].score) == (0, "", None, 0) for i in (3, 4, 6))


def test_wrapped_notices(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    gpl = "GNU General Public License\n * version 3"
    found = {r.doc_id: r.labels for r in scan_licenses(frame(spark, [(1, mit, ""), (2, bsd, ""), (3, gpl, ""), (4, prose(4), "")])).collect()}
    assert found == {1: "mit", 2: "bsd", 3: "gpl,gpl-3.0", 4: ""}


def test_quality_keeps_prose_and_drops_symbols(spark):
    good, junk = [(i, prose(i, 1500), "") for i in range(30)], [(50 + i, prose(i + 70, 1500).replace(" ", "*** "), "") for i in range(20)]
    rows = [*good, *junk, (90, None, ""), (91, "", ""), (92, "a b c " * 40, ""), (93, "x y\n\nx y\n", "")]
    trusted = spark.createDataFrame([(i,) for i in range(15)] + [(None,)], "doc_id long")
    found = {r.doc_id: r for r in score_quality(frame(spark, rows), trusted).collect()}
    assert all(found[i].kept for i in range(30)) and not any(found[i].kept for i in range(50, 94) if i in found)
    assert found[92].n_repeat_words == 120 and found[93].n_dup_lines == 1 and found[90].n_words == 0


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"{prose(i, 9)}\npage view number {i} of this fine site\n{prose(i + 50, 9)}", "") for i in range(6)]
    rows += [(20, None, ""), (21, "", ""), (21, "", "")]
    found = drop_recurring_lines(frame(spark, rows)).collect()
    assert len(found) == 9 and all("page view" not in (r.text or "") for r in found)
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in found if r.doc_id in (3, 20, 21)} == {3: (3, 1), 20: (0, 0), 21: (1, 0)}


@pytest.mark.parametrize("n", [12, 1500])
def test_templates_are_dropped_at_any_size(spark, n):
    names = [f"{a}{b}" for a in ("Al", "Be", "Co", "Di", "Ed") for b in ("an", "bo", "cy", "da", "el", "fi", "go", "hu")]
    pick = random.Random(n)
    rows = [(i, f"{prose(i, 9)}\nthis page was written by {pick.choice(names)} in {pick.choice(names)} today\n{prose(i + n, 9)}", "") for i in range(n)]
    found = drop_recurring_lines(frame(spark, rows)).collect()
    assert sum("this page" in r.text for r in found) == 0 and all(r.n_dropped == 1 for r in found)


def test_repeated_lines_stay_once(spark):
    passage = prose(77, 60)
    rows = [(i, f"{prose(i, 12)}\nShare this", "") for i in range(50)]
    rows += [(60, f"{prose(60)}\n{passage}", ""), (61, f"{passage}\n{prose(61)}", ""), (70, prose(70), ""), (71, prose(70), "")]
    found = {r.doc_id: r for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert sum("Share this" in r.text for r in found.values()) == 1 and sum(passage in r.text for r in found.values()) == 1
    assert found[70].text == found[71].text == prose(70)  # equal texts are one document


def test_groups_are_cut_only_where_no_shard_can_hold_them(spark):
    for singles, most in ((0, 4), (160, 0)):
        rows = [(i, prose(i // 8), "") for i in range(800)] + [(1000 + i, prose(1000 + i), "") for i in range(singles)]
        found = assign_shards(frame(spark, rows), shards=16).collect()
        assert len({r.doc_id for r in found}) == len(found) == len(rows)
        for s in range(16):
            assert sorted(r.slot for r in found if r.shard == s) == list(range(len(rows) // 16))
        groups = {}
        for r in found:
            groups.setdefault(r.text_crc32, set()).add(r.shard)
        assert sum(len(g) > 1 for g in groups.values()) <= most


def test_shards_are_even_and_copies_stay_together(spark):
    rows = [(i, prose(i // 4), "") for i in range(160)] + [(None, None, ""), (7, prose(1), ""), (200, "", "")]
    found = assign_shards(frame(spark, rows), shards=4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {40, 41}
    groups = {c: {r.shard for r in found if r.text_crc32 == c} for c in {r.text_crc32 for r in found}}
    assert sum(len(g) > 1 for g in groups.values()) <= 3
    assert assign_shards(frame(spark, []), shards=4).count() == 0


def test_secrets_in_code_points(spark):
    key = "q7Rz1Lk9Xw3Vb5Tn8Yp2Md6Hs4"  # invented
    text = f"é password: hunter22 and auth_key {key} but path /usr/local/share/lib0"
    found = {r.doc_id: r.secrets for r in scan_secrets(frame(spark, [(1, text, ""), (2, None, ""), (3, "token=abc", "")])).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1]] == [("assign", "password: hunter22"), ("novel", key)]
    assert found[2] == [] and found[3] == []


@pytest.mark.parametrize("alphabet", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz"])
def test_random_keys_of_any_alphabet(alphabet):
    novelty, pick, found = Novelty(), random.Random(1), 0
    for length in (24, 40, 64, 128) * 25:  # invented keys, each standing twice
        key = "".join(pick.choice(alphabet) for _ in range(length))
        text = f'{prose(length, 5)} signature = "{key}" and signature = "{key}"'
        found += sum(kind == "novel" for _, kind, _ in find_secrets(text, novelty))
    assert found >= 190
    for text in ("the secret authorization-endpoint", "auth_key = password_reset_confirmation", "a token characteristically"):
        assert find_secrets(text, novelty) == []


def test_mix_with_one_very_long_document(spark):
    rows = [(i, prose(i, 100), "a") for i in range(1000)] + [(5000, prose(1, 100_000), "a")] + [(6000 + i, prose(i, 100), "b") for i in range(500)]
    mixed = mix_sources(frame(spark, rows), weights=(5, 2, 1)).where("source = 'a'")
    r = mixed.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).first()
    assert r.target == pytest.approx(178_571, abs=1) and abs(r.taken - r.target) <= 100


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), ("a", "b", "c", None)[i % 4]) for i in range(800)] + [(900, None, "a"), (901, "", "d")]
    mixed = mix_sources(frame(spark, rows))
    found = mixed.groupBy("source", "target", "source_size").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.source_size for r in found)
    assert sum(r.target for r in found) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 0.01 * r.source_size and r.most <= 3 for r in found)
    again = mix_sources(frame(spark, rows)).select("doc_id", "copies").collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in mixed.select("doc_id", "copies").collect())


def test_network_prefers_the_order_it_saw(spark):
    def chain(seed, n=400):
        at, out = seed, []
        for _ in range(n):
            at = (at * 5 + 3 + random.Random(seed).randrange(2)) % 48
            out.append(f"w{at}")
        return out
    rows = [(i, " ".join(chain(i)), "") for i in range(120)]
    mixed = chain(3)
    random.Random(1).shuffle(mixed)
    found = {r.doc_id: r for r in masked_lm.score_documents(frame(spark, rows + [(500, " ".join(mixed), ""), (501, None, ""), (502, "", "")])).collect()}
    assert found[3].mean_log_likelihood > found[500].mean_log_likelihood
    assert found[501].n_tokens == found[502].n_tokens == 0 and found[501].log_likelihood == 0


def test_network_tells_words_of_equal_count_apart(spark):
    # every document repeats one of 512 equally frequent words, so its neighbours give a word away
    rows = [(i, " ".join([f"w{i % 512}"] * 200), "") for i in range(4096)]
    mixed = [f"w{i}" for i in range(512)]
    random.Random(1).shuffle(mixed)
    docs = frame(spark, [*rows, (9000, " ".join(mixed), "")]).coalesce(1)
    found = {r.doc_id: r.mean_log_likelihood for r in masked_lm.score_documents(docs).collect()}
    # 64 classes leave eight words each: knowing the class alone gives no more than log(1/8) a word
    assert np.mean([found[i] for i in range(512)]) > -np.log(8) and found[9000] < -np.log(512)


def test_network_is_given_one_block_at_a_time(spark):
    # all blocks of a task at once, or a block's words as one nested array, need memory for the task's whole input
    scored = masked_lm.score_documents(frame(spark, [(1, "one two three", ""), (2, None, "")]))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("FlatMapCoGroupsInArrow") and "collect_list" not in plan
    assert {r.doc_id: r.n_tokens for r in scored.collect()} == {1: 3, 2: 0}


def test_network_keeps_no_copy_of_its_vectors_for_each_block(spark, monkeypatch):
    # every block uses nearly all vectors, so a copy for each takes more disk than the texts
    drawn = np.random.default_rng(5).integers(0, 3000, (24, 10_000))
    docs = frame(spark, [(i, " ".join(f"w{w}" for w in words), "") for i, words in enumerate(drawn)]).repartitionByRange(12, "doc_id")
    kept, saved = {}, masked_lm.saved

    def noted(df, job, *by):
        kept.setdefault(job, []).append(saved(df, job, *by))
        return kept[job][-1]

    monkeypatch.setattr(masked_lm, "saved", noted)
    at_once = {r.doc_id: r.log_likelihood for r in masked_lm.score_documents(docs).collect()}
    size = sum(os.path.getsize(url2pathname(urlparse(f).path)) for f in kept["block-vectors"][0].inputFiles())
    assert size < 12 * 1000 * 64 / 4  # some 1,000 vectors of 64 bytes

    monkeypatch.setattr(masked_lm, "BLOCK", 0)  # as if the corpus were too large to go through at once
    in_parts = {r.doc_id: r.log_likelihood for r in masked_lm.score_documents(docs).collect()}
    assert len(kept["block-vectors"]) == 1 + masked_lm.WAVES
    assert in_parts == pytest.approx(at_once, rel=1e-5)


def test_word_tree_gives_every_word_its_share():
    counts = np.array([900, 70, 70, 9, 3, 3, 3, 1, 1])
    starts = np.cumsum(counts) - counts
    values, first = np.unique(-counts, return_index=True)
    tree = masked_lm.WordTree(starts[first], -values, int(counts.sum()))
    classes, _, share, (word, _, right, odds) = tree.paths(starts)
    turns = np.bincount(word, -np.logaddexp(0, np.where(right == 1, -odds, odds)), len(counts))
    assert np.exp(tree.class_odds[classes] + share + turns) == pytest.approx(counts / counts.sum(), rel=1e-5)


def test_rare_words_share_their_turns():
    # 65,536 words that occur once: 256 of them share a path of two turns
    tree = masked_lm.WordTree(np.array([0]), np.array([1]), 1 << 16)
    network = masked_lm.BlockNetwork(tree, np.arange(1 << 16))
    assert len(network.node) == 2 * 256
    every = np.arange(1 << 16)
    assert np.exp(network.step(every, every, 0, len(every))).sum() == pytest.approx(1, rel=0.5)
    assert network.uses(every)[network.context[network.path]].min() == 256


@pytest.mark.parametrize("operator", [jaccard_components, one_per_group, scan_licenses, drop_recurring_lines, scan_secrets,
                                      mix_sources, masked_lm.score_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [])).count() == 0


@pytest.mark.parametrize("toxic", [[], [0, 0], [1, 1]])
def test_no_text_is_toxic_without_both_kinds_of_labels(toxic):
    scores, spans = ToxicityModel().fit(["some words", "and others"][:len(toxic)], toxic).score(["some words", "", None])
    assert max(scores) < 0.5 and spans == [[], [], []]
