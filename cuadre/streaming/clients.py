"""Streaming jobs that track per-client state from ledger entries.

A stateful function keyed by client would be skewed, sending all sales for a walk-in placeholder
to one task. These jobs pre-aggregate each batch and merge the small result into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY
from cuadre.functions.money import total
from cuadre.marts.facts import (
    filter_dated_entries,
    build_sale_facts,
    filter_sales_with_client,
)
from cuadre.operators.periods import merge_intervals
from cuadre.policy import LAPSE_DAYS, LOYAL_VISITS
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import BUCKETS, BucketedTable, Table
from cuadre.streaming.jobs import StreamJob


class LoyaltyAlerts(StreamJob):
    """Appends to ``alerts`` when a client becomes loyal, and upserts loyal clients into ``table``.

    Each alert is emitted only once. A late-arriving older sale corrects ``table`` only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_visits: int = LOYAL_VISITS,
        buckets: int = BUCKETS,
    ):
        super().__init__(
            root, BucketedTable(spark, f"{root}/table", CLIENT_KEY, buckets)
        )
        self.min_visits = min_visits
        self.alerts = Table(spark, f"{root}/alerts")
        self._tallies = BucketedTable(spark, f"{root}/tallies", CLIENT_KEY, buckets)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_sales_with_client(build_sale_facts(stream_df)).select(
            *CLIENT_KEY, "transaction_date", "business_line"
        )

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        if self._tallies.has_batch(batch_id):
            return
        counts_df = materialize(self._updated_tallies(batch_df))
        qualifying_visit = F.get("earliest", self.min_visits - 1)
        loyal_df = counts_df.filter(F.col("visits") >= self.min_visits).select(
            *CLIENT_KEY,
            "visits",
            qualifying_visit["transaction_date"].alias("loyal_since"),
            qualifying_visit["business_line"].alias("loyal_line"),
            (F.col("visits") - F.col("arrived") < self.min_visits).alias("is_new"),
        )
        self.alerts.append(loyal_df.filter("is_new").drop("is_new"), batch_id)
        self.table.upsert(loyal_df.drop("is_new"), batch_id)
        # Write the counts last so that an interrupted batch is recomputed from the same state.
        self._tallies.upsert(counts_df.drop("arrived"), batch_id)

    def _updated_tallies(self, sales_df: DataFrame) -> DataFrame:
        """Merge the batch's visit counts with the stored counts for the same clients.

        ``visits`` is the running total, ``arrived`` is the count in this batch, and ``earliest``
        holds the first ``min_visits`` visits.
        """
        visit = F.struct(
            F.isnull("transaction_date").alias("is_undated"),
            "transaction_date",
            "business_line",
        )
        visit_count = F.count("*")
        repeat_count = F.least(visit_count, F.lit(self.min_visits)).cast("int")
        partial_counts_df = (
            sales_df.groupBy(*CLIENT_KEY, "transaction_date", "business_line")
            .agg(
                visit_count.alias("visits"),
                F.array_repeat(visit, repeat_count).alias("earliest"),
            )
            .selectExpr(*CLIENT_KEY, "visits", "visits AS arrived", "earliest")
        )
        if self._tallies.exists():
            partial_counts_df = materialize(partial_counts_df)
            existing_df = self._tallies.read(matching=partial_counts_df)
            partial_counts_df = partial_counts_df.unionByName(
                existing_df, allowMissingColumns=True
            )
        sorted_visits = F.sort_array(F.flatten(F.collect_list("earliest")))
        return partial_counts_df.groupBy(*CLIENT_KEY).agg(
            F.sum("visits").alias("visits"),
            F.sum("arrived").alias("arrived"),
            F.slice(sorted_visits, 1, self.min_visits).alias("earliest"),
        )


class ClientActivityPeriods(StreamJob):
    """Sessionizes each client's sales into activity periods, with ``lapse_days`` as the gap limit.

    A late-arriving sale can extend a period backwards or merge two. Superseded periods are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lapse_days: int = LAPSE_DAYS,
        buckets: int = BUCKETS,
    ):
        keys = [*CLIENT_KEY, "spell_start"]
        super().__init__(
            root, BucketedTable(spark, f"{root}/table", keys, buckets, CLIENT_KEY)
        )
        self.lapse_days = lapse_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sales_df = filter_dated_entries(
            filter_sales_with_client(build_sale_facts(stream_df))
        )
        return sales_df.select(*CLIENT_KEY, "transaction_date", "price_clp")

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        sale_date = F.col("transaction_date")
        daily_df = batch_df.groupBy(
            *CLIENT_KEY, sale_date.alias("spell_start"), sale_date.alias("spell_end")
        ).agg(F.count("*").alias("visits"), F.sum("price_clp").alias("revenue"))
        if self.table.exists():
            daily_df = materialize(daily_df)
            existing_df = materialize(
                self.table.read(matching=daily_df.select(*CLIENT_KEY))
            )
            self.table.replace_rows(
                existing_df, self._merged(daily_df.unionByName(existing_df)), batch_id
            )
        else:
            self.table.upsert(self._merged(daily_df), batch_id)

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum("visits").alias("visits"), total("revenue").alias("revenue")]
        return merge_intervals(
            intervals_df,
            CLIENT_KEY,
            "spell_start",
            "spell_end",
            self.lapse_days,
            agg_exprs,
        )
