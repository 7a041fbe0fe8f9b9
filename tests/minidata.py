"""Small hand-built data sets in the same table layout as a real one.

Every table is written, with the column types of the real tables; tables the
test does not fill are empty.
"""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us")
SCHEMAS = {
    "cube_docs": [("doc_id", pa.int64()), ("country_code", pa.string()), ("table_code", pa.string()),
                  ("fetched_at", TS), ("landed_at", TS), ("body", pa.string())],
    "series_docs": [("doc_id", pa.int64()), ("country_code", pa.string()), ("fetched_at", TS),
                    ("landed_at", TS), ("body", pa.string())],
    "series_catalog": [("series_id", pa.string()), ("country_code", pa.string()), ("measure", pa.string()),
                       ("unit", pa.string())],
    "countries": [("country_code", pa.string()), ("country_name", pa.string()), ("currency", pa.string()),
                  ("ppp_factor_2023", pa.decimal128(6, 4)), ("agency", pa.string())],
    "industries": [("industry_id", pa.int32()), ("common_name", pa.string()), ("code_a", pa.string()),
                   ("code_b", pa.string()), ("notes", pa.string())],
    "industry_labels": [("label", pa.string()), ("common_name", pa.string())],
    "ppp_factors": [("country_code", pa.string()), ("year", pa.int32()), ("factor", pa.float64())],
    "workforce": [("country_code", pa.string()), ("year", pa.int32()), ("total_thousands", pa.float64())],
    "unemployment_facts": [("id", pa.int64()), ("country_code", pa.string()), ("year", pa.int32()),
                           ("month", pa.int32()), ("unemployment_rate", pa.decimal128(5, 2)),
                           ("age_group", pa.string()), ("source", pa.string()), ("loaded_at", TS)],
    "employment_facts": [("id", pa.int64()), ("country_code", pa.string()), ("industry_id", pa.int32()),
                         ("year", pa.int32()), ("employment_count", pa.int64()),
                         ("employment_pct", pa.decimal128(5, 2)), ("source", pa.string()), ("loaded_at", TS)],
    "wage_facts": [("id", pa.int64()), ("country_code", pa.string()), ("industry_id", pa.int32()),
                   ("year", pa.int32()), ("wage_local", pa.decimal128(12, 2)), ("wage_local_currency", pa.string()),
                   ("wage_annual_usd_ppp", pa.decimal128(12, 2)), ("source", pa.string()), ("loaded_at", TS)],
}

INDUSTRIES = [(1, "Technology", "IC", "510", None), (6, "Total", "00-99", "000", None),
              (2, "Manufacturing", "MF", "310-339", None)]
LABELS = [("All industries", "Total"), ("Software and telecom", "Technology"),
          ("Goods manufacturing", "Manufacturing")]
T0 = datetime(2025, 1, 1)


def dec(x, scale=2):
    return None if x is None else Decimal(str(x)).quantize(Decimal(1).scaleb(-scale))


def write_dataset(folder: Path, **tables) -> str:
    """Write every table; `tables` maps a name to a list of row tuples."""
    folder.mkdir(parents=True, exist_ok=True)
    defaults = {"industries": INDUSTRIES, "industry_labels": LABELS}
    for name, cols in SCHEMAS.items():
        rows = tables.get(name, defaults.get(name, []))
        schema = pa.schema(cols)
        data = {c: [r[i] for r in rows] for i, (c, _) in enumerate(cols)}
        pq.write_table(pa.table(data, schema=schema), folder / f"{name}.parquet")
    return str(folder)


def countries(*codes):
    return [(c, f"Area {c}", "IUD", dec(1, 4), f"AG-{c}") for c in codes]


def annual_rates(code, start_id, rates: dict, loaded=T0):
    return [(start_id + i, code, y, None, dec(r), "total", f"AG-{code}", loaded) for i, (y, r) in enumerate(rates.items())]
