"""Events from JSON lines, with damaged lines told apart from good ones.

A line is good if it is one JSON object whose values have the declared types and whose required
fields are there.  Bytes are written as hex text.  Fields that aren't declared are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructField, StructType, TimestampType

DAMAGED = StructType([StructField("line", StringType()), StructField("reason", StringType())])
HEX = "^([0-9a-fA-F]{2})*$"


def written_type(declared: DataType) -> DataType:
    """The declared type with text in place of bytes."""
    if isinstance(declared, StructType):
        return StructType([StructField(f.name, written_type(f.dataType)) for f in declared])
    if isinstance(declared, ArrayType):
        return ArrayType(written_type(declared.elementType))
    return StringType() if isinstance(declared, BinaryType) else declared


def with_bytes(value: Column, declared: DataType) -> Column:
    """A parsed value with hex text turned into bytes."""
    if isinstance(declared, StructType):
        return F.when(value.isNotNull(), F.struct(*[with_bytes(value[f.name], f.dataType).alias(f.name) for f in declared]))
    if isinstance(declared, ArrayType):
        return F.transform(value, lambda v: with_bytes(v, declared.elementType))
    return F.unhex(value) if isinstance(declared, BinaryType) else value


def mistyped(value: Column, declared: DataType) -> Column:
    """Whether a variant holds a number or object where text is declared, or text that isn't hex.

    The JSON parser itself refuses wrong values of all other types.
    """
    if isinstance(declared, StructType):
        found = F.lit(False)
        for field in declared:
            found = found | mistyped(F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType)
        return found
    if isinstance(declared, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(F.exists(items, lambda v: mistyped(v, declared.elementType)), F.lit(False))
    if not isinstance(declared, (StringType, BinaryType, TimestampType)):
        return F.lit(False)
    wrong = ~F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(declared, BinaryType):
        wrong = wrong | ~F.try_variant_get(value, "$", "string").rlike(HEX)
    return F.coalesce(wrong, F.lit(False))


def parse_lines(lines: DataFrame, schema: StructType, required: tuple[str, ...]) -> DataFrame:
    """The columns of ``schema``, ``line`` and ``reason`` for every row of ``lines`` (value).

    A good line has only its event, a damaged one only its exact text and the reason.
    """
    written = StructType([*written_type(schema), StructField("_damaged", StringType())])
    # Within brackets, anything before or after the one object is an error or a second element.
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]"))), "$", "array<variant>")
    alone = (F.size("items") == 1) & F.schema_of_variant(F.get("items", F.lit(0))).startswith("OBJECT")
    parsed = lines.select("value", items.alias("items"), F.from_json("value", written, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}).alias("event"))
    missing = F.array_compact(F.array(*[F.when(F.col("event")[name].isNull(), F.lit(name)) for name in required]))
    reason = (F.when(~F.coalesce(alone, F.lit(False)), "not one JSON object")
              .when(F.col("event._damaged").isNotNull() | mistyped(F.get("items", F.lit(0)), schema), "a value has the wrong type")
              .when(F.size(missing) > 0, F.concat(F.lit("without "), F.array_join(missing, ", "))))
    good = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        *[F.when(good, with_bytes(F.col("event")[f.name], f.dataType)).alias(f.name) for f in schema],
        F.when(~good, F.col("value")).alias("line"), "reason")
