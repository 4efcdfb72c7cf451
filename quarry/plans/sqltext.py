"""The parsing rules of quarry.functions written as DuckDB SQL, for reference queries.

Reference queries restate what a job computes in plain SQL so that tests can compare
the Spark result with an independent engine over the same tables.
"""

from __future__ import annotations

DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def parse_double(expr: str) -> str:
    t = f"trim({expr})"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def parse_whole(expr: str, dtype: str = "INTEGER") -> str:
    t = f"trim({expr})"
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    whole = f"(regexp_extract({t}, '^([+-]?)', 1) || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({whole} AS {dtype}) END)"


def parse_price(expr: str) -> str:
    return parse_whole(f"string_split({expr}, '$')[-1]", "INTEGER")


def parse_key(expr: str) -> str:
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) <> 0 "
            f"THEN TRY_CAST({t} AS BIGINT) END)")


def token_name(expr: str) -> str:
    return f"replace(replace(trim({expr}), ' ', '_'), '\"', '')"


def seeded_hash(seed: int, *exprs: str) -> str:
    text = " || ':' || ".join([f"'{seed}'"] + [f"CAST({e} AS VARCHAR)" for e in exprs])
    return f"CAST('0x' || substr(md5({text}), 1, 15) AS BIGINT)"
