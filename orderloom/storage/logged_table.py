"""Table implementation for formats with their own transaction log, such as Delta."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from orderloom.operators.joins import prefiltered_semi_join, anti_join
from orderloom.operators.membership import KeySet
from orderloom.storage import files
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import StagedOverwrite, Table, WriteId

# Transaction log folder for each format, present once the first write has completed.
LOGGED_FORMATS = {"delta": "_delta_log"}


class LoggedTable(Table):
    """A table backed by a transaction log, overwritten and appended to in place.

    The format provides atomic writes and skips duplicate ``WriteId`` values, so every write is
    delegated to it and reported as applied. Use the format's own tools for compaction and vacuum.
    """

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{LOGGED_FORMATS[self.format]}")

    def stored_format(self) -> str:
        return self.format

    @property
    def read_options(self) -> dict[str, str]:
        return {}

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self.spark.read.format(self.format).load(self.path)

    def read_matching(self, keys_df: DataFrame, join_key: str) -> DataFrame:
        return prefiltered_semi_join(self.read(), keys_df, join_key)

    def overwrite(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        writer = df.write.mode("overwrite").option("overwriteSchema", True)
        return self._hand_over(writer, write_id)

    def draft(
        self, df: DataFrame, reject_condition: Column, write_id: WriteId | None = None
    ) -> StagedOverwrite:
        valid_df = df.filter(~reject_condition)
        return StagedOverwrite(
            df.filter(reject_condition), lambda: self.overwrite(valid_df, write_id)
        )

    def rewrite(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        validated_df = self._checked(df, self.read().schema)
        return self._hand_over(validated_df.write.mode("overwrite"), write_id)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> bool:
        validated_df = self._checked(df, self.read().schema) if self.exists() else df
        return self._hand_over(validated_df.write.mode("append"), write_id)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], write_id: WriteId | None = None
    ) -> bool:
        if not self.exists():
            return self.append(df, write_id)
        with scratch_scope():
            df = materialize(self._checked(df, self.read().schema))
            unmatched_df = anti_join(
                self.read(), df.select(*key_columns).distinct(), key_columns
            )
            return self.rewrite(unmatched_df.unionByName(df), write_id)

    def delete(self, keys_to_delete: KeySet, *key_columns: Column) -> None:
        self.rewrite(keys_to_delete.dropped_from(self.read(), *key_columns))

    def _hand_over(self, writer: DataFrameWriter, write_id: WriteId | None) -> bool:
        txn_options = (
            {"txnAppId": write_id.writer, "txnVersion": write_id.batch}
            if write_id
            else {}
        )
        writer.save(
            self.path,
            self.format,
            partitionBy=list(self.partition_by) or None,
            **txn_options,
        )
        self._refresh_name()
        return True
