"""Imputation and one-hot encoding of categorical features. Each indicator column is a slot."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    sort_array,
    try_element_at,
    when,
)

from lapsewatch.columns import CLIENT_COL
from lapsewatch.functions.expressions import nested_literal, unpivot_as_labels
from lapsewatch.operators.joins import Lookup
from lapsewatch.session import materialize, create_small_dataframe

# Categories with fewer training rows share one slot per feature.
MIN_CATEGORY_FREQUENCY = 20

# Maximum total categories inlined as map literals; the highest-cardinality features use joins.
MAX_INLINE_CATEGORIES = 2000

VOCABULARY_SCHEMA = (
    "feature string, category string, train_rows bigint, is_fill boolean, slot string"
)


def fit_vocabulary(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map the training categories to slots, counting nulls as the most frequent category."""
    if not features:
        return create_small_dataframe(train.sparkSession, [], VOCABULARY_SCHEMA)
    unpivoted_df = train.select(
        unpivot_as_labels(features, null_label=None).alias("feature", "category")
    )
    counts_df = materialize(unpivoted_df.groupBy("feature", "category").count())
    mode_expr = "min(struct(-count, category)) FILTER (WHERE category IS NOT NULL)"
    feature_stats_df = counts_df.groupBy("feature").agg(
        expr(mode_expr)["category"].alias("fill"),
        expr("sum(IF(category IS NULL, count, 0)) AS nulls"),
    )
    slot_expr = f"""
        IF(train_rows >= {MIN_CATEGORY_FREQUENCY},
           concat('cat__', feature, '_', category), concat('rare__', feature))"""
    return (
        counts_df.filter("category IS NOT NULL")
        .join(broadcast(feature_stats_df), "feature")
        .selectExpr(
            "feature",
            "category",
            "count + IF(category = fill, nulls, 0) AS train_rows",
            "category = fill AS is_fill",
        )
        .withColumn("slot", expr(slot_expr))
    )


class CategoryEncoder:
    """Encodes categorical features using a stored vocabulary.

    ``slots`` maps each feature to its slots, and ``fills`` to the category imputed for nulls.
    """

    def __init__(
        self, vocabulary: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES
    ) -> None:
        self.vocabulary = vocabulary
        self._lookups: dict[str, Lookup] = {}
        inline_entries, joined_entries = vocabulary.limit(max_inline + 1).collect(), []
        if len(inline_entries) > max_inline:
            is_inline = col("feature").isin(
                _select_low_cardinality_features(vocabulary, max_inline)
            )
            inline_entries = vocabulary.filter(is_inline).collect()
            high_cardinality_df = vocabulary.filter(~is_inline)
            # Collect only one row per model input and per feature, not every rare category.
            fill = when(col("is_fill"), col("category")).alias("category")
            joined_entries = (
                high_cardinality_df.select("feature", fill, "is_fill", "slot")
                .distinct()
                .collect()
            )
        # Map literal lookups are linear scans, so put the most frequent categories first.
        self._inline_entries = sorted(
            inline_entries, key=lambda entry: -entry.train_rows
        )
        self._joined_features = sorted({entry.feature for entry in joined_entries})
        entries = inline_entries + joined_entries
        self.fills = dict(sorted((e.feature, e.category) for e in entries if e.is_fill))
        self.slots = {
            feature: sorted({e.slot for e in entries if e.feature == feature})
            for feature in self.fills
        }

    def with_slot_ids(self, df: DataFrame) -> DataFrame:
        """Add ``slot_ids``: the index of each feature's active slot, or -1 for an unseen value."""
        joined_cols = {feature: f"{feature}_slot" for feature in self._joined_features}
        for feature in joined_cols:
            df = self._join_slot(df, feature)
        slot_cols = (
            joined_cols.get(feature) or self._inline_slot(feature)
            for feature in self.slots
        )
        return df.withColumn("slot_ids", _to_slot_ids(slot_cols)).drop(
            *joined_cols.values()
        )

    def slot_names(self) -> Column:
        """Return the sorted names of the slots in ``slot_ids``."""
        names = (
            get(nested_literal(slots, "array<string>"), col("slot_ids")[index])
            for index, slots in enumerate(self.slots.values())
        )
        return sort_array(array_compact(array(*names)))

    def slot_shares(self) -> list[tuple[str, str, float]]:
        """Return each feature and slot with the fraction of training rows where it is active."""
        row_count = F.sum("train_rows")
        fraction = row_count / F.sum(row_count).over(Window.partitionBy("feature"))
        return self.vocabulary.groupBy("feature", "slot").agg(fraction).collect()

    def _ids(self, feature: str) -> dict[str, int]:
        return {slot: index for index, slot in enumerate(self.slots[feature])}

    def _filled(self, feature: str) -> Column:
        return coalesce(col(feature).cast("string"), lit(self.fills[feature]))

    def _inline_slot(self, feature: str) -> Column:
        slot_ids = self._ids(feature)
        category_to_id = {
            e.category: slot_ids[e.slot]
            for e in self._inline_entries
            if e.feature == feature
        }
        return try_element_at(
            nested_literal(category_to_id, "map<string, int>"), self._filled(feature)
        )

    def _lookup(self, feature: str) -> Lookup:
        """Return the lookup from category to slot id, cached for reuse across batches."""
        if feature not in self._lookups:
            output = f"{feature}_slot"
            slot_ids = list(self._ids(feature).items())
            slot_ids_df = create_small_dataframe(
                self.vocabulary.sparkSession, slot_ids, f"slot string, {output} int"
            )
            # Use a sort-merge join: a broadcast would first collect all slots from the executors.
            lookup_df = self.vocabulary.join(slot_ids_df.hint("merge"), "slot")
            self._lookups[feature] = Lookup.of(lookup_df.select("category", output))
        return self._lookups[feature]

    def _join_slot(self, df: DataFrame, feature: str) -> DataFrame:
        keyed_df = df.withColumn("category", self._filled(feature))
        joined_df = self._lookup(feature).join(
            keyed_df, ["category"], spread_by=CLIENT_COL, how="left"
        )
        return joined_df.drop("category")


def _select_low_cardinality_features(
    vocabulary: DataFrame, max_categories: int
) -> list[str]:
    """Select the lowest-cardinality features, up to ``max_categories`` categories in total."""
    cardinalities = sorted(
        vocabulary.groupBy("feature").count().select("count", "feature").collect()
    )
    running_totals = accumulate(count for count, _ in cardinalities)
    return [
        feature
        for (_, feature), total in zip(cardinalities, running_totals)
        if total <= max_categories
    ]


def _to_slot_ids(slot_cols: Iterable[Column | str]) -> Column:
    return array(*(coalesce(slot, lit(-1)) for slot in slot_cols)).cast("array<int>")
