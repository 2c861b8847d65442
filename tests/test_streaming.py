"""Streaming reports: files arrive in waves, the job restarts, nothing is lost or counted twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.plans import reports as R
from roadstats.settings import cluster_settings
from roadstats.streaming import pairs as P
from roadstats.streaming import reports as S
from tests.conftest import canon


def waves(df, n):
    """Split a table into ``n`` disjoint parts by a hash of all its columns (repeats stay together)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def run(result, work, mode="complete", publish=None):
    query = S.start(result, f"{work}/out", f"{work}/checkpoint", mode=mode, publish=publish)
    query.awaitTermination()


def test_male_fatality_count_survives_restart(spark, odd, scratch_dir):
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    source, work = f"{scratch_dir}/stream-persons", f"{scratch_dir}/stream-male"
    parts = waves(persons, 3)
    parts[0].write.mode("append").parquet(source)
    parts[1].write.mode("append").parquet(source)
    stream = S.file_stream(spark, source, persons.columns, files_per_batch=1)
    run(S.male_fatality_stream(stream), work)
    partial = S.latest_batch(spark, f"{work}/out").collect()[0][0]
    assert partial == R.male_fatality_count(parts[0].unionByName(parts[1])).collect()[0][0]

    parts[2].write.mode("append").parquet(source)
    stream = S.file_stream(spark, source, persons.columns)
    run(S.male_fatality_stream(stream), work)
    final = S.latest_batch(spark, f"{work}/out").collect()
    assert final == R.male_fatality_count(persons).collect()


def test_casualty_totals_stream_equals_batch(spark, odd, scratch_dir):
    units = spark.read.parquet(f"{odd}/units.parquet")
    source, work = f"{scratch_dir}/stream-units", f"{scratch_dir}/stream-casualties"
    for part in waves(units, 2):
        part.write.mode("append").parquet(source)
        run(S.casualty_totals_stream(S.file_stream(spark, source, units.columns)), work)
    got = S.latest_batch(spark, f"{work}/out")
    assert canon(got.collect()) == canon(R.casualty_totals(units).collect())


def test_hit_and_run_stream_handles_late_rows_in_either_table(spark, odd, scratch_dir):
    units = spark.read.parquet(f"{odd}/units.parquet")
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    u_src, p_src, work = f"{scratch_dir}/hr-units", f"{scratch_dir}/hr-persons", f"{scratch_dir}/hr"
    u_parts, p_parts = waves(units, 2), waves(persons, 2)

    def once():
        flags = S.licensed_hit_and_run_flags(S.file_stream(spark, u_src, units.columns),
                                             S.file_stream(spark, p_src, persons.columns))
        run(flags, work, mode="update", publish=S.publish_qualified(f"{work}/out"))

    # Units of every crash arrive first, persons much later, split over two restarts.
    u_parts[0].write.mode("append").parquet(u_src)
    p_parts[0].limit(1).write.mode("append").parquet(p_src)
    once()
    u_parts[1].write.mode("append").parquet(u_src)
    p_parts[0].write.mode("append").parquet(p_src)
    once()
    p_parts[1].write.mode("append").parquet(p_src)
    once()
    # The first person row was delivered twice; a crash still counts once.
    got = S.qualified_count(spark, f"{work}/out").collect()
    assert got == R.licensed_hit_and_run_count(units, persons).collect()


def test_running_query_picks_up_new_files(spark, odd, scratch_dir):
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    source, work = f"{scratch_dir}/live-persons", f"{scratch_dir}/live-male"
    first, second = waves(persons, 2)
    first.write.mode("append").parquet(source)
    query = S.start(S.male_fatality_stream(S.file_stream(spark, source, persons.columns)),
                    f"{work}/out", f"{work}/checkpoint", available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        assert S.latest_batch(spark, f"{work}/out").collect() == R.male_fatality_count(first).collect()
        second.write.mode("append").parquet(source)
        query.processAllAvailable()
        assert S.latest_batch(spark, f"{work}/out").collect() == R.male_fatality_count(persons).collect()
    finally:
        query.stop()


def test_insured_severe_stream_handles_late_rows_in_either_table(spark, odd, scratch_dir):
    damages = spark.read.parquet(f"{odd}/damages.parquet")
    units = spark.read.parquet(f"{odd}/units.parquet")
    d_src, u_src, work = f"{scratch_dir}/is-damages", f"{scratch_dir}/is-units", f"{scratch_dir}/is"
    d_parts, u_parts = waves(damages, 2), waves(units, 2)

    def once():
        flags = S.insured_severe_flags(S.file_stream(spark, d_src, damages.columns),
                                       S.file_stream(spark, u_src, units.columns))
        run(flags, work, mode="update", publish=S.publish_qualified(f"{work}/out"))

    # Damage notes arrive first, the units of their crashes later.
    d_parts[0].write.mode("append").parquet(d_src)
    u_parts[1].write.mode("append").parquet(u_src)
    once()
    d_parts[1].write.mode("append").parquet(d_src)
    u_parts[0].write.mode("append").parquet(u_src)
    once()
    got = S.qualified_crashes(spark, f"{work}/out").collect()
    assert canon(got) == canon(R.insured_severe_no_property_damage(damages, units).collect())


def test_ethnicity_stream_pairs_late_rows_of_either_table(spark, odd, scratch_dir):
    units = spark.read.parquet(f"{odd}/units.parquet")
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    u_src, p_src, work = f"{scratch_dir}/eth-units", f"{scratch_dir}/eth-persons", f"{scratch_dir}/eth"
    u_parts, p_parts = waves(units, 3), waves(persons, 3)

    def once(files_per_batch=None):
        changes = P.ethnicity_pair_changes(S.file_stream(spark, u_src, units.columns, files_per_batch=files_per_batch),
                                           S.file_stream(spark, p_src, persons.columns, files_per_batch=files_per_batch))
        run(changes, work, mode="update", publish=P.publish_pair_totals(f"{work}/out"))

    # Units come first, then persons, then some of both, with a restart after each wave.
    u_parts[0].write.mode("append").parquet(u_src)
    persons.limit(0).write.mode("append").parquet(p_src)
    once()
    assert P.top_ethnicities(spark, f"{work}/out").collect() == []
    p_parts[2].write.mode("append").parquet(p_src)
    once()
    got = P.top_ethnicities(spark, f"{work}/out").collect()
    assert canon(got) == canon(R.top_ethnicity_per_body_style(u_parts[0], p_parts[2]).collect())
    for part in (u_parts[2], u_parts[1]):
        part.write.mode("append").parquet(u_src)
    for part in (p_parts[0], p_parts[1]):
        part.write.mode("append").parquet(p_src)
    once(files_per_batch=1)
    totals = S.latest_batch(spark, f"{work}/out").drop("LEADS")
    assert canon(totals.collect()) == canon(R.ethnicity_pairs_by_style(units, persons).select(*totals.columns).collect())
    got = P.top_ethnicities(spark, f"{work}/out").collect()
    assert canon(got) == canon(R.top_ethnicity_per_body_style(units, persons).collect())


def test_ethnicity_stream_counts_in_bulk_and_a_batch_again_once(spark, scratch_dir):
    # Made-up rows: every crash has one unit and two persons.
    crash = F.col("id").cast("string").alias("CRASH_ID")
    units = spark.range(500).select(crash, F.lit("SEDAN").alias("VEH_BODY_STYL_ID"))
    persons = spark.range(500).select(crash, F.lit("WHITE").alias("PRSN_ETHNICITY_ID"))
    changes = P.ethnicity_pair_changes(units, persons.unionByName(persons))
    assert "Python" not in changes._jdf.queryExecution().toString() and "Pandas" not in changes._jdf.queryExecution().toString()
    publish = P.publish_pair_totals(f"{scratch_dir}/eth-again")
    for batch_id, pairs in ((0, 1000), (1, 4000), (1, 4000)):
        publish(changes, batch_id)
        assert [tuple(r) for r in S.latest_batch(spark, f"{scratch_dir}/eth-again").collect()] == [("SEDAN", "WHITE", pairs, True)]


def test_recommended_state_store_runs_the_live_report(spark, sf0001):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, cluster_settings(0, 1)[key])
        got = jobs.licensed_hit_and_run_streaming(spark, sf0001).collect()
    finally:
        spark.conf.set(key, previous)
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("units", "primary_person")}
    assert got == R.licensed_hit_and_run_count(tables["units"], tables["primary_person"]).collect()


def test_a_job_called_again_goes_on_with_new_files(spark, odd, scratch_dir):
    persons = spark.read.parquet(f"{odd}/primary_person.parquet")
    folder, progress = f"{scratch_dir}/arriving", f"{scratch_dir}/progress"
    spark.conf.set("spark.roadstats.streams.dir", progress)
    try:
        for part in waves(persons, 2):
            part.coalesce(1).write.mode("append").parquet(f"{folder}/primary_person.parquet")
            got = jobs.male_fatality_count_streaming(spark, folder).collect()
    finally:
        spark.conf.unset("spark.roadstats.streams.dir")
    assert got == R.male_fatality_count(persons).collect()
    batches = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[0-9]*").load(f"{progress}/*/checkpoint/commits")
    assert batches.count() == 2
