"""Secret scans: fixed patterns, and strings that a primed compressor finds new.

Strings after a word such as `key` or `password` are candidates. A zstandard
compressor is primed with common identifiers and the text around the candidate.
How many bytes the candidate then adds, against a random string of the same length
and alphabet, shows how much of it is new: names and paths compress well, random
keys no better than that string.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"(?:pass|pwd|secret|token|key|auth|credential|bearer|private|signature)", re.A | re.I)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")  # a long word of some language looks like this, too
ASSIGNED = re.compile(r"""[:=]\s*["']?$""")
ALPHABETS = (("abcdef", string.ascii_lowercase), ("ABCDEF", string.ascii_uppercase), (string.digits,), ("+/",), ("_-",))
REACH = 48  # characters between a sensitive word and a candidate, and of context on each side
# names that code and configuration use often; strings made of them are no secrets
IDENTIFIERS = """access_key account address api_key application authorization background bucket certificate client_id
client_secret collection component config configuration connection container content controller credentials database
default description development directory document element endpoint environment example expected extension filename
function generation identifier implementation index information instance interface language location management manager
message metadata namespace notification number object operation organization parameter password permission placeholder
position private_key process production project properties protocol provider public_key reference registration repository
request resource response result schema secret_key security sequence server service session settings signature source
storage string structure subscription system template timestamp token transaction undefined username validation value
variable version workspace abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 https://www. .com .org /usr/local"""


@lru_cache(4096)
def random_like(alphabet: str, length: int) -> str:
    """A repeatable random string."""
    pick = random.Random(length)
    return "".join(pick.choice(alphabet) for _ in range(length))


def alphabet_of(text: str) -> str:
    """The usual alphabet that `text` is drawn from; letters up to f only may be hexadecimal digits."""
    held = set(text)
    return "".join(next((a for a in sizes if held.isdisjoint(set(sizes[-1]) - set(a))), sizes[-1])
                   for sizes in ALPHABETS if not held.isdisjoint(sizes[-1])) or "="


class Novelty:
    """Marginal compressed bytes of a string, given its surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_checksum=False, write_content_size=False)

    def share(self, context: str, candidate: str) -> float:
        """The bytes that `candidate` adds to `context`, for each byte that a random string like it
        adds: near 0 for known text, about 1 for random keys."""
        alone, new, chance = (len(self._compressor.compress((context + s).encode()))
                              for s in ("", candidate, random_like(alphabet_of(candidate), len(candidate))))
        return (new - alone) / max(1, chance - alone)


def find_secrets(text: str | None, novelty: Novelty, least: float = 0.85) -> list[tuple[int, str, int]]:
    """`(start, kind, end)` of every secret in `text`, in code points, sorted by start, then kind.
    A string that could be a word counts only where it is assigned, as in `key = ...`."""
    text = text or ""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        before = text[max(0, a - REACH):a]
        if SENSITIVE.search(before) and (not WORD.fullmatch(m[0]) or ASSIGNED.search(before)):
            # a repeat of the string is no context: only what lies between it and this place
            reach = REACH + len(m[0])
            around = text[max(0, a - reach):a].split(m[0])[-1][-REACH:] + text[b:b + reach].split(m[0])[0][:REACH]
            if novelty.share(around, m[0]) >= least:
                found.append((a, "novel", b))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def scan_secrets(docs: DataFrame, least: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `secrets` (structs of `kind`, `start` and `end`, in code points,
    end exclusive) for every row. Null texts count as empty and repeated rows are
    scanned alike; whole texts are searched. Other columns are ignored."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(t.as_py(), novelty, least)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [id_col, "secrets"])

    source = docs.select(F.col(id_col), F.col(text_col))
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(scan, f"`{id_col}` {id_type}, secrets array<struct<kind:string,start:long,end:long>>")
