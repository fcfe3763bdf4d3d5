"""Typed staging of raw JSON Lines feeds, with rejected lines set aside.

Each input row is one line of a JSON Lines file. A line must hold exactly one JSON
object; it is parsed once into a ``VARIANT`` and every staged column is bound either
by a JSON path (the activity log's path map, by position) or by key name (the song
catalogue). Binding rules:

* keys are case-sensitive; a missing key or a JSON null gives null; other keys are ignored;
* numeric columns take a JSON number or a numeric string (trimmed); "" gives null;
  anything else, a fraction for an integer column, or an overflow is a bad value;
* text columns keep strings exactly, and numbers as their JSON text.

Blank lines are skipped. Other lines get ``reason`` 'malformed' (not exactly one
object) or 'bad_value' (a bound value fails its type), or null when they stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import STAGING_EVENT_FIELDS, STAGING_SONG_FIELDS

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BRACKET = re.compile(r"""^\$\[\s*['"](.+)['"]\s*\]$""")


def variant_path(json_path: str) -> tuple[str, str]:
    """A path-map entry (``$['key']``, ``$["key"]`` or ``$.a.b``) as a variant path and its last key."""
    p = json_path.strip()
    m = _BRACKET.match(p)
    if m:
        key = m.group(1)
        return "$['" + key.replace("'", "\\'") + "']", key
    if p.startswith("$."):
        return p, p.split(".")[-1]
    raise ValueError(f"unsupported JSON path: {json_path}")


def _top_level_values(key: str, depth: int = 4) -> str:
    """Pattern that finds, one after another, the values that an object's own ``key`` holds.

    It steps over whole members, starting at the object's first one or after the last value
    found, so the same key inside a nested value (up to ``depth`` levels) or inside a string
    is never taken for it. No step looks back, so the number of members does not matter.
    """
    nested = r"[{\[](?:[^\"{}\[\]]++|" + _STRING + r")*+[}\]]"
    for _ in range(depth - 1):
        nested = r"[{\[](?:[^\"{}\[\]]++|" + _STRING + "|" + nested + r")*+[}\]]"
    value = rf"(?:{_STRING}|{nested}|[^\"{{}}\[\],]++)"
    own = rf'\s*+"{re.escape(key)}"\s*+:\s*+'
    return rf"(?:^\s*+\{{|\G(?<!^)\s*+,)(?:(?!{own})\s*+{_STRING}\s*+:\s*+{value}\s*+,)*+{own}({value})"


def _spelled(line: Column, key: str) -> Column:
    """The text of the last value that the line's object holds under ``key``, as the line spells it.

    In an object without inner ones every member named ``key`` is its own, so the last such name
    is cut out of the line as it is; only other lines are stepped through member by member.
    """
    name = f'"{key}"'
    rest = F.substring_index(line, name, -1)
    simple = (F.locate("{", line, 2) == 0) & rest.startswith(":") & ~line.contains("\\" + name)
    cut = F.substring_index(F.substring_index(F.substr(rest, F.lit(2)), ",", 1), "}", 1)
    found = F.regexp_extract_all(line, F.lit(_top_level_values(key)), F.lit(1))
    return F.trim(F.when(simple, cut).otherwise(F.try_element_at(found, F.lit(-1))), F.lit(" \t\r\n"))


def _blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"^\s*$"))


def parsed_object(line: Column) -> Column:
    """The line's single JSON object as a VARIANT, or null if the line is not exactly one object.

    The line must parse both as an array's only element and as an object's only member:
    whatever follows a first value breaks at least one of the two. Only a "]" can end the
    array early, so most lines are parsed once. An object may repeat a key; the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    trimmed = F.trim(line, F.lit(" \t\r\n"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    return F.when(
        trimmed.startswith("{") & trimmed.endswith("}") & wrapped.isNotNull()
        & F.when(line.contains("]"), member.isNotNull()).otherwise(True)
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull(),
        F.try_variant_get(wrapped, "$[0]", "variant"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The number that a bound value's text stands for; null if there is none."""
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    number = F.when(trimmed.rlike(f"^{_NUMBER}$"), trimmed.try_cast(dtype))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # A whole number may be written with a zero fraction (10.0) or an exponent (1.5E3).
        exact = trimmed.try_cast("decimal(38,18)")
        whole = F.when(exact == F.floor(exact), F.floor(exact).cast("string")).otherwise(trimmed).try_cast(dtype)
        number = (F.when(trimmed.rlike("^-?[0-9]+$"), trimmed.try_cast(dtype))
                  .when(trimmed.rlike(f"^{_NUMBER}$"), whole))
    return number.cast(dtype)


def stage_lines(lines: DataFrame, bindings: list[tuple[str, str, str, T.DataType]],
                line_col: str = "line") -> DataFrame:
    """Parse and type each line; adds ``reason`` and the bound columns.

    ``bindings`` lists (column, variant path, key, type) in staged column order.
    Blank lines are dropped. Nearly every line is parsed twice in total, whatever the number
    of columns: once as a VARIANT to check it is exactly one object, once by ``from_json``
    with every top-level key read as text. Numeric columns cast that text; text columns
    keep it, except that a bare JSON number keeps its own spelling in the line.
    Keys below the top level are read from the VARIANT.
    """
    keep = list(lines.columns)
    line = F.col(line_col)
    top = [b for b in bindings if b[1] == "$['" + b[2].replace("'", "\\'") + "']"]
    schema = ", ".join(f"`{key}` STRING" for _, _, key, _ in top) or "`_none` STRING"
    base = (lines.where(~_blank(line))
            .select(*keep, parsed_object(line).alias("__obj"), F.from_json(line, schema).alias("__s")))
    values, bad = [], F.lit(False)
    for name, path, key, dtype in bindings:
        if (name, path, key, dtype) in top:
            text = F.col("__s").getField(key)
        else:
            text = F.try_variant_get(F.try_variant_get("__obj", path, "variant"), "$", "string")
        if isinstance(dtype, T.StringType):
            own = F.try_variant_get("__obj", path, "variant")
            number = text.rlike(r"^-?[0-9]") & F.schema_of_variant(own).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
            value = F.when(number, F.coalesce(_spelled(line, key), text)).otherwise(text)
        else:
            value = _typed(text, dtype)
            bad = bad | (text.isNotNull() & (F.trim(text, F.lit(" \t\r\n")) != "") & F.col(f"__values.{name}").isNull())
        values.append(value.alias(name))
    # The reason looks at the finished values, so no value is worked out twice.
    typed = base.withColumn("__values", F.struct(*values))
    reason = F.when(F.col("__obj").isNull(), F.lit("malformed")).when(bad, F.lit("bad_value"))
    return typed.select(*keep, reason.alias("reason"), *[F.col(f"__values.{name}").alias(name) for name, _, _, _ in bindings])


def log_bindings(paths: list[tuple[int, str]]) -> list[tuple[str, str, str, T.DataType]]:
    """Bind the n-th path of the path map to the n-th staged log column."""
    ordered = [p for _, p in sorted(paths)]
    if len(ordered) != len(STAGING_EVENT_FIELDS):
        raise ValueError(f"path map has {len(ordered)} paths for {len(STAGING_EVENT_FIELDS)} columns")
    out = []
    for (name, dtype), p in zip(STAGING_EVENT_FIELDS, ordered):
        vp, key = variant_path(p)
        out.append((name, vp, key, dtype))
    return out


def song_bindings() -> list[tuple[str, str, str, T.DataType]]:
    """Bind each staged catalogue column to the top-level key of the same name."""
    return [(name, "$['" + name + "']", name, dtype) for name, dtype in STAGING_SONG_FIELDS]


def read_path_map(jsonpaths: DataFrame) -> list[tuple[int, str]]:
    """The path map as (position, path) pairs; it is a fixed, tiny table."""
    return [(int(r["position"]), r["json_path"]) for r in jsonpaths.select("position", "json_path").collect()]


def parse_log_lines(log_lines: DataFrame, paths: list[tuple[int, str]]) -> DataFrame:
    """Log lines with reason and the 18 staged columns (src_file, line_no, line kept)."""
    return stage_lines(log_lines, log_bindings(paths))


def song_file_lines(song_files: DataFrame) -> DataFrame:
    """One row per line of each delivered song file body, numbered from 1 within the body."""
    return song_files.select(
        "src_file", "landed_at",
        F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("pos", "line")
    ).select("src_file", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_song_files(song_files: DataFrame) -> DataFrame:
    """Song-file lines with reason and the 10 staged catalogue columns.

    ``song_files`` holds whole files (``body``) or, for files of any size, their lines
    (``line_no`` and ``line``).
    """
    return stage_lines(song_files if "line" in song_files.columns else song_file_lines(song_files), song_bindings())


def fail_on_rejects(parsed: DataFrame, what: str) -> DataFrame:
    """Strict mode: the job evaluating this fails on the first rejected line."""
    msg = F.concat(F.lit(f"{what}: rejected line "), F.col("src_file"), F.lit(":"),
                   F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))
