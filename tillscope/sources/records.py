"""Reading CSV deliveries record by record, so that a broken record costs only itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tillscope.sources.sinks import CSV_READ_OPTIONS
from tillscope.sources.tables import CSV_NULL_TOKENS

#: What can be wrong with a record, the first that applies: a field too few, one too many, or a
#: number that its declared type cannot hold.
FAULTS = ("missing_field", "extra_field", "bad_number")


def has_text(schema: T.StructType) -> bool:
    return any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def _typed(cell: Column, kind: T.DataType) -> tuple[Column, Column]:
    """The value of a cell under its declared type, and whether the type cannot hold it exactly."""
    if isinstance(kind, T.StringType):
        return cell, F.lit(False)
    exact = cell.try_cast(T.DecimalType(min(kind.precision + 8, 38), kind.scale + 8) if isinstance(kind, T.DecimalType) else kind)
    value = exact.try_cast(kind)
    held = F.coalesce(value == exact, F.lit(False))
    return value, F.coalesce(~held & ~F.upper(F.trim(cell)).isin(*CSV_NULL_TOKENS), F.lit(False))


def _texts(*names: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in names])


def _parsed(record: Column, names: list[str]) -> Column:
    """The fields of one record; ``_odd`` is NULL if there are as many as ``names``."""
    return F.from_csv(record, _texts(*names, "_odd").simpleString(),
                      {k: str(v) for k, v in CSV_READ_OPTIONS.items()} | {"header": "false", "multiLine": "true", "columnNameOfCorruptRecord": "_odd"})


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, name: str = "the table") -> DataFrame:
    """Every record of a headed CSV: the declared columns, found by name in any case, then ``fault``
    (NULL for a sound record) and ``record``, its text as delivered (rebuilt for one extra field).

    Line breaks inside quoted text belong to the text. Tables with text columns are therefore read
    with one task for each file; deliver large ones in several files.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    present = {c.lower(): c for c in header}
    if missing := [f.name for f in schema.fields if f.name.lower() not in present]:
        raise ValueError(f"{name} lacks the column(s) {', '.join(missing)}")
    fields = {c: F.col(f"`{c}`") for c in header}
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=has_text(schema), mode="PERMISSIVE", columnNameOfCorruptRecord="_record")
    numbers_only = not has_text(schema) and len(header) == len(schema.fields)
    if numbers_only:
        # Lines are cut at every comma, so that their fields still make up the text; quotes are taken off here.
        cells = reader.schema(_texts(*header, "_record")).option("quote", "").csv(path)
        record = F.coalesce("_record", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in fields.values()]))
        quoted = {c: '^"([^"]*)"$' for c in header} | {header[-1]: '^"([^"]*)"?$'}  # the end of a record closes a quote too
        fields = {c: F.when(cell.startswith('"'), F.regexp_replace(cell, quoted[c], "$1")).otherwise(cell) for c, cell in fields.items()}
    else:
        # No sound record has a field for the last column, so the reader hands out the text of each.
        cells = reader.schema(_texts(*header, "_extra", "_record")).csv(path)
        rebuilt = F.to_csv(F.struct(*fields.values(), "_extra"), {k: str(v) for k, v in CSV_READ_OPTIONS.items()})
        record = F.coalesce("_record", rebuilt)
    typed = {f.name: _typed(fields[present[f.name.lower()]], f.dataType) for f in schema.fields}
    bad = reduce(Column.__or__, [wrong for _, wrong in typed.values()])
    if numbers_only:  # only a record that is cut wrongly or has quotes in it can have a field too few or too many
        unclear = F.col("_record").isNotNull() | (bad & F.contains(record, F.lit('"')))
        longer = _parsed(record, [*header, "_extra"])
        extra = unclear & longer["_extra"].isNotNull()
        short = unclear & longer[header[-1]].isNull() & longer["_odd"].isNotNull() & _parsed(record, header)["_odd"].isNotNull()
    else:
        extra = F.col("_extra").isNotNull()
        short = fields[header[-1]].isNull() & _parsed(F.col("_record"), header)["_odd"].isNotNull()  # else its last field is there
    fault = F.when(extra, FAULTS[1]).when(short, FAULTS[0]).when(bad, FAULTS[2])
    return cells.select(*[value.alias(column) for column, (value, _) in typed.items()], fault.alias("fault"), record.alias("record"))
