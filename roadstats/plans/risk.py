"""What makes crashes deadly: risk factors of persons, and circumstances that come together.

Both analyses first reduce the tables to counts (persons per combination of factor
values, crashes per set of circumstances), so the models work on far fewer rows than
the tables have.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.sources.staging import stage

CRASH = "CRASH_ID"
SEVERITY = "PRSN_INJRY_SEV_ID"
AGE = "PRSN_AGE"
RISK_FACTORS = ("PRSN_AIRBAG_ID", "PRSN_ALC_RSLT_ID", "PRSN_GNDR_ID", "PRSN_TYPE_ID", AGE)
OLDEST = 119
REFINING_STEPS = 2

# Texts that stand for "nothing recorded".
NO_CIRCUMSTANCE = ("", "NA", "NONE", "UNKNOWN")


def age_decade(age: str | Column = AGE) -> Column:
    """``'34'`` gives ``'30'``; NULL unless the text is one to three digits and at most 119."""
    age = F.col(age) if isinstance(age, str) else age
    years = F.when(age.rlike(r"^[0-9]{1,3}\z"), age.try_cast("int"))
    return F.when(years <= OLDEST, (years - years % 10).cast("string"))


def persons_by_factors(persons: DataFrame) -> DataFrame:
    """``PERSONS`` and ``KILLED`` per combination of factor values; repeated rows and unknown outcomes don't count."""
    known = persons.where(~F.col(SEVERITY).isin("NA", "UNKNOWN")).distinct()
    return known.withColumn(AGE, age_decade()).groupBy(*RISK_FACTORS).agg(
        F.count(F.lit(1)).alias("PERSONS"), F.count_if(F.col(SEVERITY) == "KILLED").alias("KILLED"))


def fatality_risk_factors(persons: DataFrame) -> DataFrame:
    """How much each value of a factor changes a person's odds of being killed, the other factors being equal.

    ``ODDS_RATIO`` compares a value with the commonest value of its factor, by a
    logistic regression over all factors at once.  Half the sum of squared weights is
    added to its loss, so that values with few persons stay near 1.

    The driver holds one weight per value and a matrix of them; factors are codes with
    some tens of values.  NULL is a value like any other.  If nobody or everybody was killed, all ratios are 1.
    An empty table gives no rows.
    """
    groups = stage(persons_by_factors(persons), "risk-groups")
    entries = F.explode(F.array(*[F.struct(F.lit(f).alias("FACTOR"), F.col(f).alias("VALUE")) for f in RISK_FACTORS]))
    counts = groups.select(entries.alias("_entry"), "PERSONS", "KILLED").groupBy("_entry").agg(
        F.sum("PERSONS").alias("PERSONS"), F.sum("KILLED").alias("KILLED")).select("_entry.*", "PERSONS", "KILLED")
    # The commonest value comes last, where the encoder leaves it out as the baseline.
    order = Window.partitionBy("FACTOR").orderBy("PERSONS", F.col("VALUE").desc_nulls_first())
    values = stage(counts.withColumn("_place", F.row_number().over(order) - 1), "risk-values")

    total = groups.agg(F.sum("PERSONS").alias("persons"), F.sum("KILLED").alias("killed")).first()
    sizes = {r.FACTOR: r["count"] for r in values.groupBy("FACTOR").count().collect()}
    # A factor with a single value can't tell persons apart.
    telling = [f for f in RISK_FACTORS if sizes.get(f, 0) > 1]
    if not telling or total.killed in (0, total.persons):
        return values.select("FACTOR", "VALUE", "PERSONS", "KILLED", F.lit(1.0).alias("ODDS_RATIO"))

    offsets, size = {}, 0
    for factor in telling:
        offsets[factor], size = size, size + sizes[factor] - 1
    weights = _fit(groups, values, offsets, sizes, total.persons)
    rows = [(factor, place, float(weights[start + place])) for factor, start in offsets.items() for place in range(sizes[factor] - 1)]
    fitted = persons.sparkSession.createDataFrame(rows, "FACTOR string, _place int, _weight double")
    return values.join(fitted, ["FACTOR", "_place"], "left").select(
        "FACTOR", "VALUE", "PERSONS", "KILLED", F.exp(F.coalesce("_weight", F.lit(0.0))).alias("ODDS_RATIO"))


def _fit(groups: DataFrame, values: DataFrame, offsets: dict[str, int], sizes: dict[str, int], persons: int) -> np.ndarray:
    """One weight per value that isn't a baseline, factor by factor, and then the constant."""
    for factor in offsets:
        own = values.where(F.col("FACTOR") == factor).select(F.col("VALUE").alias("_value"), F.col("_place").cast("double").alias(f"_{factor}"))
        groups = groups.join(own, F.col(factor).eqNullSafe(F.col("_value"))).drop("_value")
    places = [f"_{f}" for f in offsets]
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("KILLED").cast("double").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("PERSONS") - F.col("KILLED")).cast("double").alias("weight"))))
    rows = groups.select(*places, outcomes.alias("_outcome")).select(*places, "_outcome.*").where("weight > 0")
    coded = [f"{p}_coded" for p in places]
    encoder = OneHotEncoder(inputCols=places, outputCols=coded, dropLast=True).fit(rows)
    points = VectorAssembler(inputCols=coded, outputCol="features").transform(encoder.transform(rows))
    # The loss is a mean over persons, so the penalty is divided by their number too.
    model = LogisticRegression(weightCol="weight", regParam=1.0 / persons, standardization=False, tol=1e-14, maxIter=1000).fit(points)
    weights = np.append(model.coefficients.toArray(), model.intercept)

    # A mean over many persons hardly shows the last digits of a rare value's weight; steps on the sums do.
    constant = len(weights) - 1
    used = [F.when(F.col(f"_{f}") < sizes[f] - 1, F.col(f"_{f}").cast("int") + start) for f, start in offsets.items()]
    groups = groups.select("PERSONS", "KILLED", F.array_compact(F.array(*used, F.lit(constant))).alias("_used"))
    for _ in range(REFINING_STEPS):
        weights = weights + _newton_step(groups, weights)
    return weights


def _newton_step(groups: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The change of the weights that a quadratic approximation of the penalised loss asks for."""
    known = F.array(*[F.lit(float(w)) for w in weights])
    odds = F.exp(F.aggregate("_used", F.lit(0.0), lambda total, i: total + F.get(known, i)))
    share = odds / (1 + odds)
    sums = groups.select("_used", (F.col("KILLED") - F.col("PERSONS") * share).alias("_missing"), (F.col("PERSONS") * share * (1 - share)).alias("_curve"))
    pairs = sums.select("_used", "_missing", "_curve", F.explode("_used").alias("i")).select("i", "_missing", "_curve", F.explode("_used").alias("j"))
    slope, curve = -weights, np.eye(len(weights))
    slope[-1] = curve[-1, -1] = 0.0  # the constant has no penalty
    for i, j, missing, bend in pairs.groupBy("i", "j").agg(F.sum("_missing"), F.sum("_curve")).collect():
        curve[i, j] += bend
        if i == j:
            slope[i] += missing
    return np.linalg.solve(curve, slope)


def circumstances(units: DataFrame, charges: DataFrame, factors: DataFrame) -> DataFrame:
    """Distinct ``CRASH_ID`` and circumstance (an offence, a contributing factor or a vehicle type) as ``ITEM``."""
    def items(table: DataFrame, kind: str, column: str) -> DataFrame:
        return table.where(~F.col(column).isin(*NO_CIRCUMSTANCE)).select(CRASH, F.concat(F.lit(f"{kind}="), column).alias("ITEM"))

    return reduce(DataFrame.unionByName, [
        items(charges, "CHARGE", "CHARGE"), items(factors, "FACTOR", "CONTRIB_FACTR_1_ID"),
        items(factors, "FACTOR", "CONTRIB_FACTR_2_ID"), items(units, "VEHICLE", "VEH_BODY_STYL_ID")]).distinct()


def dangerous_combinations(units: DataFrame, charges: DataFrame, factors: DataFrame, persons: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of circumstances that at least ``percent`` % of all crashes have in full, and how many of those were fatal.

    Circumstances that are too rare by themselves are left out before those of a crash
    are gathered.  A crash thus holds a bounded number of them, however many rows it has.
    """
    crashes = units.where(F.col(CRASH).isNotNull()).select(CRASH).distinct()
    number = crashes.count()
    found = stage(circumstances(units, charges, factors).join(crashes, CRASH, "left_semi"), "circumstances")
    frequent = found.groupBy("ITEM").count().where(F.col("count") * 100 >= number * percent).select("ITEM")
    fatal = persons.where(F.col(SEVERITY) == "KILLED").select(CRASH).distinct().withColumn("_fatal", F.lit(1))
    # Crashes with equal circumstances are alike from here on.
    sets = stage(found.join(frequent, "ITEM", "left_semi").groupBy(CRASH).agg(F.array_sort(F.collect_set("ITEM")).alias("items"))
                 .join(fatal, CRASH, "left").select("items", F.coalesce("_fatal", F.lit(0)).alias("fatal")), "crash-circumstances")

    with_any = sets.count()
    if not with_any:
        return sets.select(F.col("items").alias("COMBINATION"), F.lit(0).cast("long").alias("CRASHES"), F.lit(0).cast("long").alias("FATAL_CRASHES"))
    # Slightly below the wanted share, since it is a fraction; the exact test follows.
    share = min(1.0, number * percent / 100 / with_any) * (1 - 1e-9)
    mined = FPGrowth(itemsCol="items", minSupport=share).fit(sets).freqItemsets
    combinations = stage(mined.where(F.col("freq") * 100 >= number * percent).select(
        F.array_sort("items").alias("COMBINATION"), F.col("freq").alias("CRASHES")), "combinations")

    deadly = sets.where("fatal = 1").groupBy("items").agg(F.count(F.lit(1)).alias("_n")).withColumn("_first", F.explode("items"))
    deaths = (combinations.withColumn("_first", F.col("COMBINATION")[0]).join(deadly, "_first")
              .where(F.size(F.array_except("COMBINATION", "items")) == 0).groupBy("COMBINATION").agg(F.sum("_n").alias("_deadly")))
    return combinations.join(deaths, "COMBINATION", "left").select(
        "COMBINATION", "CRASHES", F.coalesce("_deadly", F.lit(0)).cast("long").alias("FATAL_CRASHES"))
