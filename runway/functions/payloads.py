"""Scoring request bodies: ``{"data": {"ndarray": [[x1, x2], ...]}}``.

A payload is valid when it is a JSON object whose ``data.ndarray`` is a non-empty array
of arrays of exactly ``width`` JSON numbers (2 and 2.0 alike; other fields and white
space are ignored). Otherwise its error is the first of ``malformed`` (NULL, not JSON,
no such array, a cell that is not a number), ``empty`` and ``wrong_width``.

Parsing uses Spark's VARIANT type, which keeps each cell's JSON type, so the string
"2" or ``true`` is told apart from the number 2 without any Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Put after the payload, to tell that parsing did not stop before its end.
_END = "end of payload"
_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def with_parsed_payload(df: DataFrame, payload: str = "payload", width: int = 2,
                        name: str = "parsed") -> DataFrame:
    """Add ``name``: ``struct<matrix: array<array<double>>, n_rows: int, error: string>``.

    ``matrix`` and ``n_rows`` are NULL for an invalid payload; ``error`` is NULL for a
    valid one. The body is parsed once per row: each step is its own projection.
    """
    doc, cells = f"_{name}_doc", f"_{name}_cells"
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(f',"{_END}"]')))
    out = df.withColumn(doc, F.try_variant_get(whole, "$", "array<variant>"))
    complete = (F.size(doc) == 2) & (F.try_variant_get(F.get(doc, F.lit(1)), "$", "string") == _END)
    out = out.withColumn(doc, F.when(complete, F.try_variant_get(F.get(doc, F.lit(0)), "$.data.ndarray", "array<variant>")))
    out = out.withColumn(cells, F.transform(
        F.col(doc), lambda r: F.try_variant_get(r, "$", "array<variant>")))
    rows, c = F.col(doc), F.col(cells)
    numeric = F.forall(c, lambda r: r.isNotNull() & F.forall(
        r, lambda x: F.coalesce(F.schema_of_variant(x).rlike(_NUMBER), F.lit(False))))
    malformed = rows.isNull() | ~F.coalesce(numeric, F.lit(False))
    error = (F.when(malformed, "malformed")
             .when(F.size(rows) == 0, "empty")
             .when(F.exists(c, lambda r: F.size(r) != width), "wrong_width"))
    out = out.withColumn(f"_{name}_error", error)
    err = F.col(f"_{name}_error")
    matrix = F.transform(c, lambda r: F.transform(r, lambda x: F.try_variant_get(x, "$", "double")))
    out = out.withColumn(name, F.struct(
        F.when(err.isNull(), matrix).alias("matrix"),
        F.when(err.isNull(), F.size(rows)).alias("n_rows"),
        err.alias("error")))
    return out.drop(doc, cells, f"_{name}_error")
