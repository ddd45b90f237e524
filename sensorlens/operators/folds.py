"""Deterministic, seeded fold assignment that is independent of row order and cluster size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.ranking import with_row_index
from sensorlens.operators.skew import salted_left_join
from sensorlens.schema import TRAIN


@dataclass(frozen=True)
class FoldSpec:
    """K-fold settings for train samples: stratified by label, or grouped by a column."""

    count: int = 10
    seed: int = 8888
    grouped_by: str | None = None

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("Cross-validation needs at least two folds.")

    @property
    def column(self) -> str:
        """The name of the fold column that `with_folds` adds for this spec."""
        return f"fold_{self.count}_{self.seed}_{self.grouped_by or 'stratified'}"


def _assign_folds_round_robin(
    df: DataFrame, key_col: str, strata_cols: Sequence[str], specs: Sequence[FoldSpec]
) -> DataFrame:
    """For each spec, order rows by stratum and a seeded hash, then assign folds round-robin."""
    spec_structs = [
        F.struct(
            F.lit(spec.count).alias("n_folds"), F.lit(spec.seed).alias("split_seed")
        )
        for spec in specs
    ]
    hashed_df = df.select(
        F.inline(F.array(*spec_structs)), key_col, *strata_cols
    ).withColumn("draw", F.xxhash64(F.col("split_seed").cast("long"), key_col))
    indexed_df = with_row_index(
        hashed_df, ["n_folds", "split_seed"], [*strata_cols, "draw", key_col], "turn"
    )
    fold = (F.col("turn") % F.col("n_folds")).cast("int")
    return indexed_df.select(
        "n_folds", "split_seed", key_col, *strata_cols, fold.alias("fold")
    )


def stratified_folds(labelled_df: DataFrame, specs: Sequence[FoldSpec]) -> DataFrame:
    """Assign each sample a fold for every spec. Per label, fold sizes differ by at most one."""
    return _assign_folds_round_robin(labelled_df, "sample_id", ["label"], specs)


def with_folds(samples_df: DataFrame, specs: Sequence[FoldSpec]) -> DataFrame:
    """Add one fold column per spec to stored or materialized samples. Test samples get nulls."""
    specs = list(dict.fromkeys(specs))
    is_train = F.col("split") == TRAIN
    train_df = samples_df.where(is_train)
    assigned_df = samples_df

    for spec in specs:
        if spec.grouped_by:
            group_key = F.struct(spec.grouped_by).alias("_group")
            folds_df = _assign_folds_round_robin(
                train_df.select(group_key).distinct(), "_group", [], [spec]
            )
            group_folds_df = folds_df.select("_group", F.col("fold").alias(spec.column))
            assigned_df = salted_left_join(
                assigned_df.select("*", group_key),
                group_folds_df,
                ["_group"],
                "sample_id",
            )
            assigned_df = assigned_df.drop("_group")

    if stratified_specs := [spec for spec in specs if not spec.grouped_by]:
        fold_exprs = [
            F.max(
                F.when(
                    (F.col("n_folds") == spec.count)
                    & (F.col("split_seed") == spec.seed),
                    F.col("fold"),
                )
            ).alias(spec.column)
            for spec in stratified_specs
        ]
        sample_folds_df = (
            stratified_folds(train_df, stratified_specs)
            .groupBy("sample_id")
            .agg(*fold_exprs)
        )
        assigned_df = assigned_df.join(sample_folds_df, "sample_id", "left")

    return assigned_df.select(
        *samples_df.columns,
        *[F.when(is_train, F.col(spec.column)).alias(spec.column) for spec in specs],
    )
