"""Tool calls of chats: linked with their results, put in dependency order, validated and serialised.

The arguments of a call may use the result of another call of the same chat by
an object ``{"result_of": "<call id>"}``. Such a call comes in a later step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
          "null": type(None)}


_UNPAIRED = re.compile("[\ud800-\udfff]")


def escaped(text: str) -> str:
    """The text with unpaired surrogates, which no column can hold, as JSON escapes."""
    return _UNPAIRED.sub(lambda found: f"\\u{ord(found[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; equal values give equal text."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _is_a(value, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _TYPES.get(kind, object))


def problem_in(value, schema: dict, at: str = "arguments") -> str | None:
    """The first breach of a JSON schema (type, enum, required, properties, additionalProperties, items)."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return f"{at} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and not schema.get("additionalProperties", True):
                return f"{at}.{name} is unknown"
            if found := name in known and problem_in(value[name], known[name], f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, x in enumerate(value) if (found := problem_in(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def _used_calls(value) -> Iterator[str]:
    waiting = [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, dict):
            if isinstance(value.get("result_of"), str):
                yield value["result_of"]
            waiting += value.values()
        elif isinstance(value, list):
            waiting += value


def _read_arguments(schemas: dict[str, dict]):
    @F.pandas_udf("arguments string, problem string, uses array<string>")
    def read(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, arguments):
            try:
                value = json.loads(text or "{}")
                own = canonical(value)
                problem = problem_in(value, schemas[name]) if name in schemas else "unknown tool"
                rows.append((own, problem and escaped(problem), sorted(set(map(escaped, _used_calls(value))))))
            except (ValueError, RecursionError):
                rows.append((None, "arguments are no JSON", []))
        return pd.DataFrame(rows, columns=["arguments", "problem", "uses"])
    return read


def _steps(calls: DataFrame) -> DataFrame:
    """The step of every call: 0 without dependencies, else one after the last call it uses; none in a cycle.

    Each pass places the calls whose dependencies are all placed, so there are
    as many passes as the longest chain of calls.
    """
    keys = ["conv_id", "call_id"]
    uses = calls.select(*keys, F.explode("uses").alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = cut_lineage(uses.join(known, ["conv_id", "used"]))
    latest = calls.select(*keys).join(waiting, keys, "left_anti").withColumn("step", F.lit(0))
    placed, left = latest, waiting.count()
    while left:
        last = latest.select("conv_id", F.col("call_id").alias("used"))
        still = cut_lineage(waiting.join(last, ["conv_id", "used"], "left_anti"))
        latest = cut_lineage(waiting.select(*keys).distinct().join(still, keys, "left_anti")
                             .withColumn("step", F.lit(1) + (latest.agg(F.max("step")).first()[0] or 0)))
        placed, waiting, before, left = placed.union(latest), still, left, still.count()
        if left == before:
            break
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call id of a chat, with its result and its place in the order of work.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON text), ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``text``.
    ``schemas`` maps tool names to JSON schemas.

    Returns ``conv_id``, ``step``, ``turn``, ``call_id``, ``name``, ``problem`` (null
    if valid), ``status`` and ``message``, the call and its result as canonical
    JSON. Sorting by step, turn and call id puts every call after those it uses.
    ``status`` is "linked", "no result", "no call" for a result alone, or
    "cycle" for calls that wait for each other. Of calls or results that repeat
    an id the earliest counts (by turn, then text). Rows without a chat or call
    id are left out. Empty tables give an empty result.
    """
    keys = ["conv_id", "call_id"]
    calls = (calls.dropna(subset=keys).groupBy(*keys)
             .agg(F.min(F.struct("turn", "name", "arguments")).alias("call")).select(*keys, "call.*")
             .withColumn("read", _read_arguments(schemas)("name", "arguments"))
             .select(*keys, "turn", "name", "read.*"))
    calls = cut_lineage(calls)
    results = (results.dropna(subset=keys).groupBy(*keys)
               .agg(F.min(F.struct("turn", "text")).alias("result")))
    linked = calls.join(_steps(calls), keys, "left").withColumn("called", F.lit(True)).join(
        results.hint("shuffle_hash"), keys, "full")

    @F.pandas_udf("string")
    def message(ids: pd.Series, names: pd.Series, arguments: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([canonical({"id": own, "name": name, "arguments": json.loads(given) if given else None, "result": text})
                          for own, name, given, text in zip(ids, names, arguments, texts)], dtype=object)

    status = (F.when(F.col("called").isNull(), "no call").when(F.col("step").isNull(), "cycle")
              .when(F.col("result").isNull(), "no result").otherwise("linked"))
    return linked.select("conv_id", "step", F.coalesce("turn", "result.turn").alias("turn"), "call_id", "name", "problem",
                         status.alias("status"), message("call_id", "name", "arguments", "result.text").alias("message"))
