"""The questions behind five reports, answered as their titles put them.

The fixed reports count rows: person rows with a high death count, pairs of
units and persons of the same crash, notes that say ``'NONE'``.  These queries count
what the titles name instead (crashes, vehicles, people), each once, however often
a row is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions import first_digits, integer_part
from roadstats.operators import groups_having, number_rows, top_k, unmatched
from roadstats.plans.reports import CAR_STYLES, CRASH, STATE, STYLE, ZIP, int_sql
from roadstats.plans.vehicles import VEHICLE
from roadstats.sources.staging import stage

# What a damage note says, in upper case and without white space around it, when nothing was damaged.
NO_PROPERTY = ("", "NONE", "NONE LISTED", "NO DAMAGE", "NA", "N/A")
# White space as Unicode has it, the no-break space included.
AROUND = r"(?U)^\s+|\s+\z"


def crashes_over_two_males_killed(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes in which more than ``threshold`` males died, summed over all distinct persons of the crash."""
    males = persons.where(F.col(CRASH).isNotNull() & (F.col("PRSN_GNDR_ID") == "MALE")).distinct()
    killed = males.groupBy(CRASH).agg(F.try_sum(integer_part("DEATH_CNT")).alias("MALES_KILLED"))
    return killed.where(F.col("MALES_KILLED") > threshold)


CRASHES_OVER_TWO_MALES_KILLED_SQL = f"""
SELECT CRASH_ID, CAST(SUM({int_sql('DEATH_CNT')}) AS BIGINT) AS MALES_KILLED FROM (SELECT DISTINCT * FROM primary_person) p
WHERE PRSN_GNDR_ID = 'MALE' AND CRASH_ID IS NOT NULL GROUP BY 1 HAVING SUM({int_sql('DEATH_CNT')}) > 2
"""


def crashes_without_females_by_state(persons: DataFrame) -> DataFrame:
    """Licence states ranked by their crashes in which no person is recorded as female.

    Persons are reduced to one row per crash and state before crashes are tested.
    """
    female = F.coalesce(F.col("PRSN_GNDR_ID") == "FEMALE", F.lit(False))
    pairs = persons.where(F.col(CRASH).isNotNull()).groupBy(CRASH, STATE).agg(F.max(female).alias("_female"))
    tested = pairs.withColumn("_any", F.max("_female").over(Window.partitionBy(CRASH)))
    counted = tested.where(~F.col("_any")).groupBy(STATE).agg(F.count(F.lit(1)).alias("CRASHES"))
    return number_rows(counted, "CRASHES", STATE).select(STATE, "CRASHES", "POSITION")


CRASHES_WITHOUT_FEMALES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS CRASHES,
       CAST(row_number() OVER (ORDER BY COUNT(DISTINCT CRASH_ID) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS POSITION
FROM primary_person WHERE CRASH_ID IS NOT NULL
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE' AND CRASH_ID IS NOT NULL)
GROUP BY 1
"""


def _severe(column: str, threshold: int) -> Column:
    return F.coalesce(first_digits(column).try_cast("decimal(38,0)") > threshold, F.lit(False))


def insured_severe_cars_undamaged_property(units: DataFrame, damages: DataFrame, threshold: int = 4) -> DataFrame:
    """Crashes with insured cars damaged above ``threshold`` and no note of damaged property, and their number of such ``CARS``."""
    severe = _severe("VEH_DMAG_SCL_1_ID", threshold) | _severe("VEH_DMAG_SCL_2_ID", threshold)
    cars = units.where(F.col(STYLE).isin(*CAR_STYLES) & F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & severe & F.col(CRASH).isNotNull())
    counted = cars.select(*VEHICLE).distinct().groupBy(CRASH).agg(F.count("UNIT_NBR").alias("CARS"))
    note = F.upper(F.regexp_replace("DAMAGED_PROPERTY", AROUND, ""))
    return unmatched(counted, groups_having(damages, CRASH, ~note.isin(*NO_PROPERTY)), CRASH)


def _severe_sql(column: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_extract({column}, '[0-9]+', 0) AS HUGEINT) > 4, FALSE)"


INSURED_SEVERE_CARS_UNDAMAGED_PROPERTY_SQL = f"""
SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS CARS FROM units u
WHERE VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE', 'POLICE CAR')
  AND contains(FIN_RESP_TYPE_ID, 'INSURANCE') AND ({_severe_sql('VEH_DMAG_SCL_1_ID')} OR {_severe_sql('VEH_DMAG_SCL_2_ID')})
  AND CRASH_ID IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
      AND upper(trim(DAMAGED_PROPERTY, ' \t\n\r' || chr(160))) NOT IN ('', 'NONE', 'NONE LISTED', 'NO DAMAGE', 'NA', 'N/A'))
GROUP BY 1
"""


def charged_two_wheelers(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Number of two-wheelers (crash and unit number) against which a charge was filed."""
    bikes = units.where(F.upper(STYLE).contains("MOTORCYCLE")).select(*VEHICLE).dropna().distinct()
    charged = charges.where(F.col("CHARGE").isNotNull() & (F.col("CHARGE") != "NA")).select(*VEHICLE).dropna().distinct()
    return bikes.join(charged, list(VEHICLE)).agg(F.count(F.lit(1)).alias("CHARGED_TWO_WHEELERS"))


CHARGED_TWO_WHEELERS_SQL = """
SELECT COUNT(*) AS CHARGED_TWO_WHEELERS FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u JOIN charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE upper(u.VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%' AND c.CHARGE <> 'NA') v
"""


def top_zips_alcohol_factor(units: DataFrame, factors: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver ZIPs with most crashes of a car to which alcohol contributed, by the recorded factors.

    Cars, factors and ZIPs are reduced to distinct vehicles before they meet.
    """
    alcohol = [F.coalesce(F.upper(c).contains("ALCOHOL"), F.lit(False)) for c in ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")]
    cars = units.where(F.col(STYLE).isin(*CAR_STYLES)).select(*VEHICLE).dropna().distinct()
    drunk = factors.where(alcohol[0] | alcohol[1]).select(*VEHICLE).dropna().distinct()
    homes = persons.select(*VEHICLE, ZIP).dropna().distinct()
    crashes = cars.join(drunk, list(VEHICLE)).join(homes, list(VEHICLE)).select(CRASH, ZIP).distinct()
    return top_k(crashes.groupBy(ZIP).agg(F.count(F.lit(1)).alias("CRASH_COUNT")), "CRASH_COUNT", ZIP, k)


TOP_ZIPS_ALCOHOL_FACTOR_SQL = """
SELECT p.DRVR_ZIP, COUNT(DISTINCT u.CRASH_ID) AS CRASH_COUNT
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_BODY_STYL_ID IN
        ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE', 'POLICE CAR')) u
JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM unit_factors
      WHERE upper(CONTRIB_FACTR_1_ID) LIKE '%ALCOHOL%' OR upper(CONTRIB_FACTR_2_ID) LIKE '%ALCOHOL%') f USING (CRASH_ID, UNIT_NBR)
JOIN primary_person p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.DRVR_ZIP IS NOT NULL GROUP BY 1 ORDER BY CRASH_COUNT DESC, p.DRVR_ZIP LIMIT 5
"""


def death_count_conflicts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Units whose own death count, their persons' death counts and their persons recorded as killed don't agree."""
    def deaths(table: DataFrame, unit: Column, person: Column, killed: Column) -> DataFrame:
        return table.distinct().select(*VEHICLE, *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in
                                                   (("UNIT_DEATHS", unit), ("PERSON_DEATHS", person), ("PERSONS_KILLED", killed))])

    number, none = integer_part("DEATH_CNT"), F.lit(0)
    killed = (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("long")
    rows = deaths(units, number, none, none).unionByName(deaths(persons, none, number, killed)).dropna(subset=list(VEHICLE))
    figures = ["UNIT_DEATHS", "PERSON_DEATHS", "PERSONS_KILLED"]
    summed = rows.groupBy(*VEHICLE).agg(*[F.try_sum(c).alias(c) for c in figures])
    return summed.where("NOT (UNIT_DEATHS = PERSON_DEATHS AND PERSON_DEATHS = PERSONS_KILLED)")


DEATH_COUNT_CONFLICTS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, CAST(SUM(a) AS BIGINT) AS UNIT_DEATHS, CAST(SUM(b) AS BIGINT) AS PERSON_DEATHS, CAST(SUM(k) AS BIGINT) AS PERSONS_KILLED
FROM (SELECT CRASH_ID, UNIT_NBR, COALESCE({int_sql('DEATH_CNT')}, 0) AS a, 0 AS b, 0 AS k FROM (SELECT DISTINCT * FROM units) u
      UNION ALL SELECT CRASH_ID, UNIT_NBR, 0, COALESCE({int_sql('DEATH_CNT')}, 0), CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END
      FROM (SELECT DISTINCT * FROM primary_person) p) r
WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2 HAVING NOT (SUM(a) = SUM(b) AND SUM(b) = SUM(k))
"""


def collision_partners(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For crashes of exactly two units: how often each pair of body styles met, and how many died in the first of the two.

    A crash's units are counted before styles are paired, so a crash with very many
    units is left out as one row and never paired.  Every unit meets one partner.
    """
    vehicles = units.select(*VEHICLE).dropna().distinct()
    numbers = vehicles.groupBy(CRASH).agg(F.count(F.lit(1)).alias("_n"), F.min("UNIT_NBR").alias("_a"), F.max("UNIT_NBR").alias("_b")).where("_n = 2")
    met = numbers.select(CRASH, F.explode(F.array(F.struct(F.col("_a").alias("UNIT_NBR"), F.col("_b").alias("_partner")),
                                                  F.struct(F.col("_b").alias("UNIT_NBR"), F.col("_a").alias("_partner")))).alias("_two")).select(CRASH, "_two.*")
    styles = stage(units.select(*VEHICLE, STYLE).dropna(subset=list(VEHICLE)).distinct(), "styles")
    killed = (persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select(*VEHICLE, "PRSN_NBR").dropna().distinct()
              .groupBy(*VEHICLE).agg(F.count(F.lit(1)).alias("_killed")))
    partner = styles.select(CRASH, F.col("UNIT_NBR").alias("_partner"), F.col(STYLE).alias("PARTNER_STYLE"))
    pairs = met.join(styles, list(VEHICLE)).join(partner, [CRASH, "_partner"]).join(killed, list(VEHICLE), "left")
    return pairs.groupBy(F.col(STYLE).alias("BODY_STYLE"), "PARTNER_STYLE").agg(
        F.count(F.lit(1)).alias("UNITS"), F.coalesce(F.sum("_killed"), F.lit(0)).cast("bigint").alias("KILLED"))


COLLISION_PARTNERS_SQL = """
WITH two AS (SELECT CRASH_ID FROM units GROUP BY 1 HAVING COUNT(DISTINCT UNIT_NBR) = 2),
     s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS style FROM units WHERE CRASH_ID IN (SELECT CRASH_ID FROM two)),
     k AS (SELECT CRASH_ID, UNIT_NBR, COUNT(DISTINCT PRSN_NBR) AS killed FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1, 2)
SELECT a.style AS BODY_STYLE, b.style AS PARTNER_STYLE, COUNT(*) AS UNITS, CAST(COALESCE(SUM(killed), 0) AS BIGINT) AS KILLED
FROM s a JOIN s b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR
LEFT JOIN k ON k.CRASH_ID = a.CRASH_ID AND k.UNIT_NBR = a.UNIT_NBR GROUP BY 1, 2
"""
