"""Alleles that cases carry more or less often than controls."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varlake.operators.cohort import ALLELE
from varlake.sources.fs import ensure_checkpoint_dir

# Executors need numpy and pandas for the tests below, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tables whose likelihoods differ by less than this share are equally likely.
TIE = 1e-7

# P-values are ranked in slices, this many for each halving.
SLICES = 64


def exact_tests(cases: int, controls: int, carriers: int) -> tuple[int, np.ndarray]:
    """Fisher's two-sided p-values for every possible number of cases among ``carriers``.

    Returns the smallest possible number and the p-values from it on.
    Likelihoods come from the ratios of neighbouring tables, so large cohorts
    need no factorials.
    """
    low, high = max(0, carriers - controls), min(carriers, cases)
    x = np.arange(low, high, dtype=float)
    ratios = np.log(carriers - x) + np.log(cases - x) - np.log(x + 1) - np.log(controls - carriers + x + 1)
    likelihood = np.concatenate([[0.0], np.cumsum(ratios)])
    likelihood = np.exp(likelihood - likelihood.max())
    ordered = np.sort(likelihood)
    sums = np.cumsum(ordered)
    return low, sums[np.searchsorted(ordered, likelihood * (1 + TIE), side="right") - 1] / sums[-1]


def _p_values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["p_value"] = 1.0
        margins = [frame["cases"], frame["controls"], frame["case_carriers"] + frame["control_carriers"]]
        for (cases, controls, carriers), rows in frame.groupby(margins):
            low, p = exact_tests(int(cases), int(controls), int(carriers))
            frame.loc[rows.index, "p_value"] = p[rows["case_carriers"].to_numpy() - low]
        yield frame[["assembly", "case_carriers", "control_carriers", "alleles", "p_value"]]


def adjusted(tests: DataFrame) -> DataFrame:
    """``q_value`` (Benjamini-Hochberg) of each ``p_value`` of an assembly.

    ``tests`` has one row per p-value with how many ``alleles`` have it.
    Ranks and minima are taken inside slices of similar p-values and then over
    the slices, of which an assembly has some 70,000 at most.
    """
    # The smallest p-values have the highest slices; zero, which has no logarithm, comes beyond them.
    sliced = tests.withColumn("slice", F.coalesce(F.floor(-SLICES * F.log2("p_value")), F.lit(1100 * SLICES)))
    part = ["assembly", "slice"]
    upwards = Window.partitionBy(*part).orderBy("p_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    downwards = Window.partitionBy(*part).orderBy(F.desc("p_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    smaller = Window.partitionBy("assembly").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.partitionBy("assembly").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)

    totals = sliced.groupBy(*part).agg(F.sum("alleles").alias("n")).select(
        *part,
        F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("assembly")).alias("all"),
    )
    rank = F.col("before") + F.sum("alleles").over(upwards)
    scaled = sliced.join(totals, part).withColumn("scaled", F.col("p_value") * F.col("all") / rank)
    least = scaled.groupBy(*part).agg(F.min("scaled").alias("least")).select(*part, F.min("least").over(larger).alias("beyond"))
    q = F.least(F.min("scaled").over(downwards), F.col("beyond"), F.lit(1.0))
    return scaled.join(least, part).select("assembly", "p_value", q.alias("q_value"))


def case_control(calls: DataFrame, is_case: Column) -> DataFrame:
    """Carriers among cases and controls for every allele, with p- and q-value.

    ``is_case`` tells cases by ``sample_id``; all other samples are controls.
    Each assembly is tested by itself.  Alleles with equal numbers of carriers
    share one test, so the exact test runs once for each pair of numbers.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    case = F.coalesce(is_case, F.lit(False))
    cohort = calls.select("assembly", "sample_id").distinct().groupBy("assembly").agg(
        F.count_if(case).alias("cases"), F.count_if(~case).alias("controls")
    )
    carriers = (
        calls.select(*ALLELE, "sample_id")
        .distinct()
        .groupBy(*ALLELE)
        .agg(F.count_if(case).alias("case_carriers"), F.count_if(~case).alias("control_carriers"))
        .checkpoint()
    )
    pair = ["assembly", "case_carriers", "control_carriers"]
    # The cohort has one row per assembly of the catalog.
    pairs = carriers.groupBy(*pair).agg(F.count("*").alias("alleles")).join(F.broadcast(cohort), "assembly")
    tested = pairs.mapInPandas(
        _p_values, "assembly string, case_carriers bigint, control_carriers bigint, alleles bigint, p_value double"
    ).checkpoint()
    q = adjusted(tested.groupBy("assembly", "p_value").agg(F.sum("alleles").alias("alleles")))
    # Most alleles are rare and share few pairs; adaptive execution broadcasts the pairs or splits those keys.
    return carriers.join(tested.join(q, ["assembly", "p_value"]).drop("alleles"), pair).select(
        *ALLELE, "case_carriers", "control_carriers", "p_value", "q_value"
    )
