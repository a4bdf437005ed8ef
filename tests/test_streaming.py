"""The streaming jobs give the batch answer whatever the order of arrival, and wherever they are stopped."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS
from flamewatch.operators.cleaning import NUM_FEATURES, TextCleaner
from flamewatch.operators.concurrency import map_concurrently
from flamewatch.operators.ingest import drop_unused_columns
from flamewatch.plans import common_sql, streams, streams_sql
from flamewatch.plans.inputs import Inputs
from flamewatch.sources.storage import Folder
from flamewatch.sources.tables import SCHEMAS, create_local_df
from flamewatch.streaming import batch_log
from flamewatch.streaming.corpus import ModelRefresher, RatedCorpus
from flamewatch.streaming.feed import CommentTagger, HourlyFlags, IdfUpdater
from flamewatch.streaming.monitoring import EVENT_SCHEMA, ConfusionMonitor, EventLog
from flamewatch.streaming.replay import files_per_batch, replay
from tests import brute_force, tables

FEED_JOBS = [
    streams.stream_categorize_comments,
    streams.stream_hourly_flags,
    streams.stream_update_idf,
    streams.stream_confusion_matrix,
]
EXACT_JOBS = [streams.stream_ingest_files, *FEED_JOBS, streams.merge_new_ratings]


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def expected_batch_result(data_dir, job):
    return brute_force.query(data_dir, getattr(streams_sql, job.__name__.upper()))


def fail_after_each_write(monkeypatch, batch):
    """Make the job fail right after each table of one batch is written, before Spark commits the batch."""
    write = Folder.write

    def write_and_fail(folder, *args, **kwargs):
        is_new = not folder.is_complete()
        write(folder, *args, **kwargs)
        if is_new and folder.path.endswith(f"batch={batch}"):
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Folder, "write", write_and_fail)


def test_restarts_lose_and_double_nothing(spark, odd_dir, folder, monkeypatch):
    def run_through_stops(job):
        output = folder / job.__name__
        stops = 0
        result = None
        while result is None:
            try:
                result = job(spark, odd_dir, output.path)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
                stops += 1
        assert stops > 0
        assert (output / "checkpoint" / "commits" / "2").exists()
        return result.toArrow()

    retrain = streams.stream_retrain_logistic
    unbroken = retrain(spark, odd_dir).toArrow()
    fail_after_each_write(monkeypatch, batch=1)
    for job, result in map_concurrently(
        spark, run_through_stops, [*EXACT_JOBS, retrain]
    ).items():
        brute_force.assert_same_rows(
            result, unbroken if job is retrain else expected_batch_result(odd_dir, job)
        )


def test_feed_jobs_take_word_lists_that_are_too_large_to_broadcast(
    run_jobs, odd_dir, monkeypatch
):
    def joining_cleaner(inputs):
        return TextCleaner(
            inputs.table("stop_words"), inputs.lexicon(), max_broadcast_words=2
        )

    monkeypatch.setattr(Inputs, "cleaner", property(joining_cleaner))
    for job, result in zip(FEED_JOBS, run_jobs(odd_dir, *FEED_JOBS), strict=True):
        brute_force.assert_same_rows(result, expected_batch_result(odd_dir, job))


def test_a_file_of_several_parts_is_read_by_several_tasks_in_one_batch(
    spark, folder, tmp_path, monkeypatch
):
    sizes = {"a.csv": 10, "long [1] 50%.csv": 9000, "c.csv": 10, "d.csv": 5000}
    lines = [
        (name, n + 1, f"text,{n},0,0,0,,0,0,0,0")
        for name, size in sizes.items()
        for n in range(size)
    ]
    data_dir = tables.write(
        tmp_path / "data", tables.EDGE_CASES | {"comment_lines": lines}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_each_write(patch, batch=1)
        streams.stream_ingest_files(spark, data_dir, (folder / "out").path)
    streams.stream_ingest_files(spark, data_dir, (folder / "out").path)

    records = spark.read.parquet((folder / "out" / "records").path).withColumn(
        "task", F.input_file_name()
    )
    files = records.groupBy("file_name").agg(
        F.count("*"), F.count_distinct("batch"), F.count_distinct("task") > 1
    )
    assert {row[0]: row[1:] for row in files.collect()} == {
        name: (n, 1, n > 10) for name, n in sizes.items()
    }


def test_a_batch_reads_neither_the_history_nor_the_corpus(
    spark, inputs, folder, tmp_path, monkeypatch
):
    n_batches = 11
    comment = tables.EDGE_CASES["comment_feed"][0]
    rating = tables.EDGE_CASES["comment_ratings"][0]
    for n in range(n_batches):
        tables.write_file(
            tmp_path / "comment_feed" / f"{n}.parquet",
            "comment_feed",
            [(10**6 + n, *comment[1:])],
        )
        tables.write_file(
            tmp_path / "comment_ratings" / f"{n}.parquet",
            "comment_ratings",
            [(n, 10**6, *rating[2:])],
        )
    feed, ratings = (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .schema(SCHEMAS[table])
        .parquet(str(tmp_path / table))
        for table in ("comment_feed", "comment_ratings")
    )
    scorer = EventLog(folder / "scores", inputs.cleaner, inputs.deployed_logistic)
    arrivals = scorer.arrivals(feed, ratings)
    runs = {
        scorer: arrivals,
        ConfusionMonitor(folder / "monitor", LABELS): arrivals.withColumn(
            "predictions", F.lit("000001")
        ),
        IdfUpdater(folder / "idf", inputs.cleaner, inputs.table()): feed,
        RatedCorpus(
            folder / "merge",
            drop_unused_columns(inputs.table()),
            inputs.table("comment_feed"),
        ): ratings,
    }
    tracker = spark.sparkContext.statusTracker()
    stages = spark.sparkContext._jsc.sc().statusStore()

    def rows_read_by_batch(job):
        process, read, seen = job.process, [], set()

        def process_and_count(batch, batch_id):
            process(batch, batch_id)
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            own = tracker.getJobIdsForGroup(
                spark.sparkContext.getLocalProperty("spark.jobGroup.id")
            )
            new = {
                stage for one in own for stage in tracker.getJobInfo(one).stageIds
            } - seen
            seen.update(new)
            read.append(
                sum(stages.lastStageAttempt(stage).inputRecords() for stage in new)
            )

        monkeypatch.setattr(job, "process", process_and_count)
        job.start(runs[job]).awaitTermination()
        return read

    for read in map_concurrently(spark, rows_read_by_batch, runs).values():
        assert len(read) == n_batches and len(set(read[1:])) == 1
        assert 0 < read[1] % NUM_FEATURES < 10
    state = spark.read.format("statestore").load((folder / "idf" / "checkpoint").path)
    assert (
        "comment_text" not in state.schema.simpleString()
        and "counts" not in state.schema.simpleString()
    )


def test_rows_that_arrive_in_any_order_over_several_runs(
    spark, odd_dir, inputs, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "BATCHES_PER_BUNDLE", 2)

    def deliver(table, part):
        rows = random.Random(4).sample(
            tables.EDGE_CASES[table], len(tables.EDGE_CASES[table])
        )
        tables.write_file(tmp_path / table / f"{part}.parquet", table, rows[part::3])
        return spark.readStream.schema(SCHEMAS[table]).parquet(str(tmp_path / table))

    for part in range(3):
        feed = deliver("comment_feed", part)
        ratings = deliver("comment_ratings", part)
        scorer = EventLog(folder / "scores", inputs.cleaner, inputs.deployed_logistic)
        scorer.catch_up(scorer.arrivals(feed, ratings))
        cells = ConfusionMonitor(folder / "monitor", LABELS).catch_up(
            scorer.log.stream()
        )
        hours = HourlyFlags(
            folder / "hours", inputs.cleaner, inputs.deployed_logistic
        ).catch_up(feed)
        corpus = RatedCorpus(
            folder / "merge",
            drop_unused_columns(inputs.table()),
            inputs.table("comment_feed"),
        )
        merged = corpus.catch_up(ratings)

    brute_force.assert_same_rows(
        cells.toArrow(), brute_force.query(odd_dir, streams_sql.STREAM_CONFUSION_MATRIX)
    )
    brute_force.assert_same_rows(
        hours.toArrow(), brute_force.query(odd_dir, streams_sql.STREAM_HOURLY_FLAGS)
    )
    expected = brute_force.query(odd_dir, streams_sql.MERGE_NEW_RATINGS).drop_columns(
        "label_total"
    )
    brute_force.assert_same_rows(merged.toArrow(), expected)
    assert [row.rating_id for row in corpus.unknown_ratings().collect()] == [13]
    assert (folder / "merge" / "ratings_bundles").names() == ["bundle=0"]


def test_the_matrix_is_right_after_every_batch_and_its_state_stays_in_the_jvm(
    spark, folder, capsys
):
    draw = random.Random(6)
    log = batch_log.BatchLog(folder / "events", EVENT_SCHEMA)
    monitor = ConfusionMonitor(folder / "monitor", ("a", "b"))
    predicted = {}
    rated = {}
    for batch_id in range(5):
        events = []
        for comment_id in draw.choices(range(40), k=50):
            rating = (
                tables.at(draw.randrange(4)),
                draw.getrandbits(40),
                "".join(draw.choices("01-", k=2)),
            )
            events.append(
                (
                    comment_id,
                    *draw.choice([(f"{comment_id % 4:02b}", None), (None, rating)]),
                )
            )
        for comment_id, predictions, rating in events:
            if predictions:
                predicted[comment_id] = predictions
            else:
                rated[comment_id] = max(rating, rated.get(comment_id, rating))
        log.at(batch_id).write(create_local_df(spark, events, EVENT_SCHEMA))
        query = monitor.start(log.stream())
        query.awaitTermination()

        cells = (
            cell
            for one in predicted.keys() & rated.keys()
            for cell in zip("ab", rated[one][2], predicted[one])
        )
        expected = Counter(
            (target, int(label), int(said))
            for target, label, said in cells
            if label != "-"
        )
        assert {row[:3]: row.n for row in monitor.result().collect()} == expected
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_a_much_rated_comment_is_one_event_per_batch(spark, inputs, folder):
    labels = (f"int(id % 2) AS {label}" for label in LABELS)
    time = "TIMESTAMP_NTZ '2024-03-09 00:00:00' + make_dt_interval(0, 0, 0, id)"
    columns = (
        "id AS rating_id",
        "100L AS comment_id",
        *labels,
        f"{time} AS rated_at",
        f"{time} AS received_at",
    )
    ratings = replay(
        spark.range(60_000, numPartitions=4).selectExpr(*columns), folder / "ratings"
    )
    scorer = EventLog(folder / "scores", inputs.cleaner, inputs.deployed_logistic)
    events = scorer.catch_up(
        scorer.arrivals(replay(inputs.table("comment_feed"), folder / "feed"), ratings)
    )
    assert events.where("comment_id = 100").count() == scorer.log.last_id() + 1 >= 3
    cells = (
        ConfusionMonitor(folder / "monitor", LABELS)
        .catch_up(scorer.log.stream(files_per_batch=1))
        .collect()
    )
    assert [(row.label, row.n) for row in cells] == [(1, 1)] * 6


def test_a_running_job_tags_a_redelivered_comment_once(
    spark, odd_dir, inputs, folder, tmp_path
):
    arrivals = tmp_path / "feed"
    arrivals.mkdir()
    tagger = CommentTagger(folder / "tags", inputs.cleaner, inputs.deployed_logistic)
    query = tagger.start(
        spark.readStream.schema(SCHEMAS["comment_feed"]).parquet(str(arrivals)),
        every="1 second",
    )
    try:
        for number, rows in enumerate(
            [
                tables.EDGE_CASES["comment_feed"][:5] * 1000,
                tables.EDGE_CASES["comment_feed"],
            ]
        ):
            tables.write_file(tmp_path / "next.parquet", "comment_feed", rows)
            (tmp_path / "next.parquet").rename(arrivals / f"{number}.parquet")
            query.processAllAvailable()
            assert tagger.result().count() == len(set(rows))
    finally:
        query.stop()
    expected = brute_force.query(odd_dir, streams_sql.STREAM_CATEGORIZE_COMMENTS)
    brute_force.assert_same_rows(tagger.result().toArrow(), expected)


def test_models_are_published_whole_after_every_batch(inputs, folder):
    refresher = ModelRefresher(
        folder, inputs.cleaner, inputs.table(), inputs.table("comment_feed")
    )
    refresher.catch_up(replay(inputs.table("comment_ratings"), folder / "arrivals"))
    assert (folder / "models").names() == [f"batch={batch}" for batch in range(3)]
    for batch in range(3):
        models = refresher.log.at(batch).read()
        assert (models.dtypes, models.count()) == (
            inputs.table("deployed_logistic").dtypes,
            6,
        )


def test_a_running_refresher_publishes_after_a_single_rating(
    spark, inputs, folder, tmp_path
):
    tables.write_file(
        tmp_path / "arrivals" / "one.parquet",
        "comment_ratings",
        tables.EDGE_CASES["comment_ratings"][:1],
    )
    ratings = spark.readStream.schema(SCHEMAS["comment_ratings"]).parquet(
        str(tmp_path / "arrivals")
    )
    refresher = ModelRefresher(
        folder / "out", inputs.cleaner, inputs.table(), inputs.table("comment_feed")
    )
    query = refresher.start(ratings, every="1 second")
    try:
        query.processAllAvailable()
        assert [row.converged for row in refresher.result().collect()] == [True] * 6
    finally:
        query.stop()


def test_a_few_more_ratings_take_few_passes_and_reach_the_optimum(
    spark, medium_dir, folder
):
    inputs = Inputs(spark, medium_dir)
    arrivals = folder / "arrivals"
    refresher = ModelRefresher(
        folder / "out", inputs.cleaner, inputs.texts(), inputs.table("comment_feed")
    )
    stream = spark.readStream.schema(SCHEMAS["comment_ratings"])
    passes = []
    is_late = F.pmod(F.xxhash64("rating_id"), F.lit(400)) == 0
    for late in (False, True):
        (arrivals / str(late)).write(
            inputs.table("comment_ratings").where(is_late == late)
        )
        published = refresher.catch_up(stream.parquet((arrivals / "*").path)).collect()
        passes.append(sum(row.n_passes for row in published))
    assert refresher.log.last_id() == 1 and (arrivals / "True").read().count() > 0
    assert passes[1] < passes[0] / 4

    merged = brute_force.query(medium_dir, streams_sql.MERGE_NEW_RATINGS).to_pandas()
    admitted = sorted(
        row.comment_id for row in refresher.corpus.admitted.read_all().collect()
    )
    assert admitted == sorted(merged.comment_id[merged.action == "inserted"])
    texts = f"SELECT comment_id AS id, comment_text AS text FROM ({streams_sql.MERGE_NEW_RATINGS})"
    entries = brute_force.query(
        medium_dir, f"WITH {common_sql.counted(texts)} FROM counts"
    )
    counts = brute_force.to_dense_matrix(merged.comment_id, entries, "tf")
    for row in published:
        rated = merged[row.target].isin([0, 1]).to_numpy()
        x = counts[rated]
        y = merged[row.target][rated].to_numpy(int)
        loss = brute_force.log_loss(x @ row.weights + row.intercept, y)
        assert row.n_train == len(y)
        if loss > 0.002:
            intercept, weights = brute_force.fit_logistic_newton(x, y)
            assert loss < brute_force.log_loss(x @ weights + intercept, y) + 0.002


def test_only_the_texts_of_rated_feed_comments_are_shuffled(inputs, folder, capsys):
    corpus = RatedCorpus(
        folder / "merge",
        drop_unused_columns(inputs.table()),
        inputs.table("comment_feed"),
    )
    corpus.catch_up(
        replay(inputs.table("comment_ratings"), folder / "arrivals")
    ).explain()
    up_to_the_feed = capsys.readouterr().out.split("FileScan parquet")[1]
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        up_to_the_feed.split("Exchange hashpartitioning")[-1],
    )


def test_a_job_leaves_the_session_as_it_found_it(spark, odd_dir):
    before = spark.conf.getAll
    streams.stream_categorize_comments(spark, odd_dir)
    assert spark.conf.getAll == before
    assert not spark.streams.active


@pytest.mark.parametrize("n_files", [1, 2, 3, 4, 7, 30, 31])
def test_a_replay_has_three_or_four_batches_given_enough_files(n_files):
    assert min(n_files, 3) <= len(range(0, n_files, files_per_batch(n_files))) <= 4
