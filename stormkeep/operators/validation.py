"""Validation of release rows against the declared key, before loading.

Within one release file, exact repeated rows are kept once; rows with a null
key part, and every copy of a key that occurs with differing values, are left
out (quarantined). Few keys repeat, so the rows are split by them:

* one pass reads the key columns alone and finds the keys that repeat within a
  file. It is a count with partial sums, so that a key repeated millions of times
  collapses inside each task before the shuffle. Their list is the filter of the
  other passes: broadcast up to a checked size, joined by key beyond it;
* rows of all other keys are valid as they are. They are read with the columns that
  the caller wants and never grouped, sorted or, below that size, shuffled;
* rows of repeated keys are compared. Each carries a 64-bit hash of all its values
  and of its null positions; a key is consistent when the hash agrees across its
  copies, and its values are the ``first()`` of the group, which is exact because
  all copies are identical.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep import context, schemas
from stormkeep.functions.sqltext import ident
from stormkeep.sources.lake import file_name_of, release_year


def _value_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"{ident(name)} + 0.0"  # -0.0 and 0.0 are the same value
    return ident(name)


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash of the values of ``columns`` and of their null positions.

    Spark's hash skips null inputs, so the null positions are hashed
    first: a value moved from one null column to another still changes
    the fingerprint. Fingerprints are only compared between copies of the
    same key in the same file, so two differing copies collide with
    probability about 2^-64.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    nulls = ", ".join(f"{ident(c)} IS NULL" for c in columns)
    values = ", ".join(_value_sql(c, types[c]) for c in columns)
    return F.expr(f"xxhash64({nulls}, {values})")


def _valued(exprs: dict[str, str]) -> list[Column]:
    """The named expressions. Plain columns get no alias: the optimizer would try the row
    hash with every mix of the old and new names."""
    return [F.col(n) if e == ident(n) else F.expr(e).alias(n) for n, e in exprs.items()]


def key_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


class ReleaseRows:
    """Rows of a set of release files of one table, and their key audit.

    ``rows`` has ``source_file`` and the file columns of ``table_name``.
    """

    def __init__(self, rows: DataFrame, table_name: str):
        self.rows = rows
        self.table_name = table_name
        self.keys = schemas.KEYS[table_name]
        self.file_columns = [f.name for f in schemas.ROWS_SCHEMAS[table_name].fields][1:]

    # -- key audit ---------------------------------------------------------
    @property
    def _key(self) -> list[str]:
        return ["source_file", *self.keys]

    @cached_property
    def repeated(self) -> DataFrame:
        """The (source_file, key) pairs without nulls that more than one row has."""
        pairs = (self.rows.where(key_not_null(self.keys)).groupBy(*self._key).count()
                 .where("count > 1").select(*self._key))
        found = pairs.limit(context.SMALL_SIDE_ROWS + 1).collect()
        if len(found) > context.SMALL_SIDE_ROWS:
            return pairs
        return F.broadcast(self.rows.sparkSession.createDataFrame(found, pairs.schema))

    def single_rows(self) -> DataFrame:
        """The rows whose key no other row of their file has."""
        return self.rows.where(key_not_null(self.keys)).join(self.repeated, self._key, "left_anti")

    def key_groups(self, keep: list[str] | dict[str, str] | None = None) -> DataFrame:
        """One row per repeated (source_file, key): ``_copies`` (rows), ``_consistent``
        (all copies identical) and the ``keep`` values taken from any copy.

        ``keep`` lists file columns, or maps output names to SQL expressions
        over the file columns.
        """
        if keep is None:
            keep = {}
        elif not isinstance(keep, dict):
            keep = {c: ident(c) for c in keep}
        keep = {n: e for n, e in keep.items() if n not in self.keys}
        fp = row_fingerprint(self.rows, self.file_columns)
        copies = self.rows.join(self.repeated, self._key, "left_semi").select(
            *self._key, fp.alias("_fp"), *_valued(keep))
        return copies.groupBy(*self._key).agg(
            F.count(F.lit(1)).alias("_copies"),
            (F.min("_fp") == F.max("_fp")).alias("_consistent"),
            *[F.expr(f"first({ident(n)})").alias(n) for n in keep],
        )

    def loaded(self, columns: list[str] | None = None) -> DataFrame:
        """Validated rows: ``data_year`` (from the file name), ``source_file``
        and the key plus ``columns`` (default: all), in file column order."""
        wanted = set(self.file_columns if columns is None else columns) | set(self.keys)
        ordered = [c for c in self.file_columns if c in wanted]
        return self.validated({c: ident(c) for c in ordered}, order=ordered)

    def validated(self, exprs: dict[str, str], order: list[str] | None = None) -> DataFrame:
        """Validated rows as ``data_year``, ``source_file`` and the named SQL
        expressions over the file columns (keys included by name)."""
        data_year = release_year(file_name_of(F.col("source_file"))).alias("data_year")
        names = order or list(exprs)
        single = self.single_rows().select(data_year, "source_file", *_valued({n: ident(n) if n in self.keys else exprs[n] for n in names}))
        kept_once = self.key_groups(keep=exprs).where("_consistent").select(data_year, "source_file", *names)
        return single.unionByName(kept_once)

    def bad_keys(self) -> DataFrame:
        """(source_file, key) pairs whose copies differ."""
        return self.key_groups().where(~F.col("_consistent")).select(*self._key)

    def quarantine(self) -> DataFrame:
        """Every left-out row with its file and reason ('null_key' or
        'duplicate_key'); all copies of a conflicting key are listed."""
        null_rows = self.rows.where(~key_not_null(self.keys)).withColumn("reason", F.lit("null_key"))
        conflicting = (
            self.rows.join(self.repeated, self._key, "left_semi").join(self.bad_keys(), self._key, "left_semi")
            .withColumn("reason", F.lit("duplicate_key"))
        )
        data_year = release_year(file_name_of(F.col("source_file")))
        out = null_rows.unionByName(conflicting)
        return out.select(
            F.lit(self.table_name).alias("table_name"),
            data_year.alias("data_year"), "source_file", "reason", *self.file_columns)

    def file_counts(self) -> DataFrame:
        """Per source file: ``file_rows``, ``loaded_rows``, ``quarantined_rows``
        and ``repeat_rows`` (exact repeats dropped); they add up."""
        per_key = self.key_groups().groupBy("source_file").agg(
            F.sum(F.when(F.col("_consistent"), F.col("_copies") - 1).otherwise(F.lit(0))).alias("repeat_rows"),
            F.sum(F.when(~F.col("_consistent"), F.col("_copies")).otherwise(F.lit(0))).alias("conflict_rows"),
        )
        per_file = self.rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("file_rows"),
            F.count_if(~key_not_null(self.keys)).alias("null_key_rows"),
        )
        out = per_file.join(per_key, "source_file", "left").fillna(
            0, ["repeat_rows", "conflict_rows"])
        quarantined = F.col("null_key_rows") + F.col("conflict_rows")
        return out.select(
            "source_file",
            F.col("file_rows").cast("bigint").alias("file_rows"),
            (F.col("file_rows") - quarantined - F.col("repeat_rows")).cast("bigint").alias("loaded_rows"),
            quarantined.cast("bigint").alias("quarantined_rows"),
            F.col("repeat_rows").cast("bigint").alias("repeat_rows"),
        )

    # -- declared constraints ---------------------------------------------
    def violations(self) -> DataFrame:
        """One row per row breaking the key or width rules (each copy of a
        repeated row on its own): ``source_file``, the key columns and
        ``violations``: 'null_key', 'duplicate_key', then 'width:<COLUMN>'
        for each text longer than its declared width, in file column order."""
        # Only rows of repeated keys meet by key; a file's rows without a key do not gather in one task.
        bad = self.bad_keys().withColumn("_dup", F.lit(True))
        flagged = (self.rows.where(~key_not_null(self.keys)).unionByName(self.single_rows()).withColumn("_dup", F.lit(None).cast("boolean"))
                   .unionByName(self.rows.join(self.repeated, self._key, "left_semi").join(bad, self._key, "left")))
        checks = [
            F.when(~key_not_null(self.keys), F.lit("null_key")),
            F.when(F.col("_dup"), F.lit("duplicate_key")),
        ] + [
            F.when(F.length(F.col(c)) > w, F.lit(f"width:{c}"))
            for c, w in schemas.WIDTHS[self.table_name]
        ]
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        return (
            flagged.select("source_file", *self.keys, found.alias("violations"))
            .where(F.size("violations") > 0)
        )
