"""Parsing raw ad-event lines into typed events.

Lines come from JSON-array log files, one object per line, so a line may carry
a leading ``[``, a trailing ``,`` or a trailing ``]``.  Two rules are offered:

* the *positional* rule, which the detectors use: strip framing characters,
  split on commas and take the first four ``name:value`` pieces by position;
* the *by-name* rule, which reads the line as a JSON object and so accepts
  reordered keys, IPv6 addresses and values holding commas or spaces.

Both are column expressions, so they run inside the JVM, are vectorised with
the scan and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters the positional rule deletes everywhere in a line, values included:
# square brackets, double quote, curly braces and the space (U+0020).
DELETED_CHARS = '[]"{} '
# A piece is well formed when it splits on ':' into exactly one name and one
# value; trailing colons are ignored.
PIECE_PATTERN = r"\A[^:]*:[^:]+:*\z"
# The value of a piece: the text after its first ':' up to the next ':'.
VALUE_PATTERN = r"\A[^:]*:([^:]+)"
# Whole-string decimal integer, optionally signed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Epoch seconds that fit a timestamp, which counts microseconds in 64 bits.
MIN_EPOCH_S = -9223372036854
MAX_EPOCH_S = 9223372036854

EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")

# Reasons a line is rejected, in the order they are checked.
REJECT_NULL = "null payload"
REJECT_FEW_FIELDS = "fewer than four fields"
REJECT_BAD_PIECE = "malformed field"
REJECT_BAD_TIME = "non-integer unix_time"
REJECT_TIME_RANGE = "unix_time out of range"
REJECT_BAD_CATEGORY = "non-integer category_id"
REJECT_CATEGORY_RANGE = "category_id outside 32 bits"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _positional_raw(line) -> Column:
    """Apply the positional rule: a struct of the raw values and a reject reason.

    Fields: ``seconds`` (bigint), ``category_id`` (int), ``ip``, ``type`` and
    ``reason`` (null when accepted).  Intermediate results (the pieces, then
    their values) are bound with lambdas, so each string operation runs once
    per evaluation.
    """
    line = _col(line)
    cleaned = F.regexp_replace(F.translate(line, DELETED_CHARS, ""), r",+\z", "")

    def checked(v: Column) -> Column:
        time_digits = v["v0"].rlike(INTEGER_PATTERN)
        cat_digits = v["v1"].rlike(INTEGER_PATTERN)
        seconds = F.when(time_digits, v["v0"].try_cast("bigint"))
        category = F.when(cat_digits, v["v1"].try_cast("int"))
        reason = (
            F.when(line.isNull(), F.lit(REJECT_NULL))
            .when(v["n"] < 4, F.lit(REJECT_FEW_FIELDS))
            .when(~v["shaped"], F.lit(REJECT_BAD_PIECE))
            .when(~time_digits, F.lit(REJECT_BAD_TIME))
            .when(seconds.isNull() | ~seconds.between(MIN_EPOCH_S, MAX_EPOCH_S), F.lit(REJECT_TIME_RANGE))
            .when(~cat_digits, F.lit(REJECT_BAD_CATEGORY))
            .when(category.isNull(), F.lit(REJECT_CATEGORY_RANGE))
        )
        return F.struct(seconds.alias("seconds"), category.alias("category_id"), v["v2"].alias("ip"),
                        v["v3"].alias("type"), reason.alias("reason"))

    def values(pieces: Column) -> Column:
        extracted = F.struct(
            F.size(pieces).alias("n"),
            F.forall(pieces, lambda p: p.rlike(PIECE_PATTERN)).alias("shaped"),
            *[F.regexp_extract(F.get(pieces, i), VALUE_PATTERN, 1).alias(f"v{i}") for i in range(4)])
        return F.get(F.transform(F.array(extracted), checked), 0)

    return F.get(F.transform(F.array(F.split(cleaned, ",", -1)), values), 0)


def _typed(r: Column) -> Column:
    ok = r["reason"].isNull()
    return F.struct(
        F.when(ok, F.timestamp_seconds(r["seconds"])).alias("unix_time"),
        F.when(ok, r["category_id"]).alias("category_id"),
        F.when(ok, r["ip"]).alias("ip"),
        F.when(ok, r["type"]).alias("type"),
        r["reason"].alias("reason"),
    )


def positional_fields(line) -> Column:
    """Parse a line with the positional rule.

    Returns a struct ``(unix_time timestamp, category_id int, ip string,
    type string, reason string)``; ``reason`` is null for an accepted line and
    names the first failed check otherwise, in which case the other fields are
    null.  Prefer :func:`with_positional_fields` on DataFrames, which
    evaluates the rule once per line.
    """
    return _typed(_positional_raw(line))


def with_positional_fields(df: DataFrame, line: str = "line", out: str = "parsed") -> DataFrame:
    """Add struct column ``out`` holding :func:`positional_fields` of column ``line``.

    The rule runs in its own projection and the typed struct is built from
    its result in the next, so the rule is evaluated once per line; Catalyst
    does not merge projections when that would repeat an expensive
    expression.
    """
    staged = df.withColumn("_positional", _positional_raw(F.col(line)))
    return staged.withColumn(out, _typed(F.col("_positional"))).drop("_positional")


def _keep(df: DataFrame, col: str, accepted: bool) -> DataFrame:
    # A generator over a zero- or one-element array rather than a Filter: a
    # filter on the parse result would be pushed below the projection that
    # computes it and re-evaluate the whole parse for every use.
    test = (lambda x: x["reason"].isNull()) if accepted else (lambda x: x["reason"].isNotNull())
    kept = F.explode(F.filter(F.array(F.col(col)), test))
    return df.select(*[c for c in df.columns if c != col], kept.alias(col))


def keep_accepted(df: DataFrame, col: str = "parsed") -> DataFrame:
    """Rows whose parse in struct column ``col`` was accepted."""
    return _keep(df, col, True)


def keep_rejected(df: DataFrame, col: str = "parsed") -> DataFrame:
    """Rows whose parse in struct column ``col`` was rejected."""
    return _keep(df, col, False)


def by_name_fields(line) -> Column:
    """Parse a line as one JSON object, taking fields by (case-sensitive) name.

    The line is trimmed of white space, one leading ``[`` and any trailing
    ``,`` or ``]`` characters.  ``unix_time`` must be a JSON integer (epoch
    seconds), ``category_id`` a JSON integer within 32 bits, ``ip`` a
    non-empty string and ``type`` a string.  Returns the same struct as
    :func:`positional_fields`; ``reason`` is ``'rejected'`` for any failure.
    """
    line = _col(line)
    body = F.regexp_replace(F.regexp_replace(line, r"\A\s+|\s+\z", ""), r"\A\[", "")
    body = F.regexp_replace(body, r"[,\]]+\z", "")
    # The parser stops after a first value, so the object is followed by a mark that has to be found right behind it.
    marked = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    alone = F.try_variant_get(marked, "$[1]", "int").eqNullSafe(F.lit(0)) & F.try_variant_get(marked, "$[2]", "variant").isNull()
    doc = F.when(alone, F.try_variant_get(marked, "$[0]", "variant"))

    def field(name: str) -> Column:
        return F.try_variant_get(doc, f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(field(name))

    is_object = F.schema_of_variant(doc).startswith("OBJECT<")
    seconds = F.try_variant_get(doc, "$.unix_time", "bigint")
    category = F.try_variant_get(doc, "$.category_id", "int")
    ip = F.try_variant_get(doc, "$.ip", "string")
    typ = F.try_variant_get(doc, "$.type", "string")
    ok = (
        is_object
        & (kind("unix_time") == "BIGINT") & seconds.between(MIN_EPOCH_S, MAX_EPOCH_S)
        & (kind("category_id") == "BIGINT") & category.isNotNull()
        & (kind("ip") == "STRING") & (F.length(ip) > 0)
        & (kind("type") == "STRING")
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, F.timestamp_seconds(seconds)).alias("unix_time"),
        F.when(ok, category).alias("category_id"),
        F.when(ok, ip).alias("ip"),
        F.when(ok, typ).alias("type"),
        F.when(~ok, F.lit("rejected")).alias("reason"),
    )
