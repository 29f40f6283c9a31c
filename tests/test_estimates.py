"""Test sketches and models against exact values and held-out days."""

import hashlib
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from chattrail.analytics import audience
from chattrail.analytics.rules import label_by_rules
from chattrail.models import abandonment, forecast, routing, topics
from chattrail.models.intents import discover_intents
from chattrail.models.journey_clusters import cluster_journeys
from chattrail.models.topics import discover_topics
from chattrail.plans.events import parse_events
from chattrail.queries import dashboards, flow, integrations, models
from chattrail.session import session_options
from chattrail.sources.archive import TABLE_SCHEMAS, Archive
from tests import made_up
from tests.compare import assert_same_rows, collect_rows, runs
from tests.made_up import message, typed_input_message

CUT_OFF = "TIMESTAMP '2025-03-13 05:00:00'"


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_non_inlined_rules_produce_same_labels(spark, archive):
    source = Archive(spark, archive.path)
    labels_df = label_by_rules(
        source.records(), source.table("custom_rules"), max_inline_rules=0
    )
    assert_same_rows(labels_df, archive.relation("classify_custom_rules"))


@runs(dashboards.approx_active_users)
def test_approx_active_users_are_within_tolerance(archive, result):
    exact_counts = archive.select(
        """
        SELECT dia_real, count(*), count(DISTINCT user_id), count(DISTINCT case_id),
               (SELECT count(DISTINCT user_id) FROM full_events WHERE e.dia_real::DATE - dia_real::DATE BETWEEN 0 AND 6)
        FROM full_events AS e WHERE dia_real IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
        "full_events",
    )
    for estimated, exact in zip(
        sorted(collect_rows(result)), collect_rows(exact_counts), strict=True
    ):
        assert estimated[:2] == exact[:2] and all(
            map(is_close, estimated[2:], exact[2:])
        )


def test_sketches_have_bounded_size_and_merge_across_days(spark):
    events_df = spark.range(900_000).selectExpr(
        "concat('2025-03-0', 1 + id % 3) AS dia_real",
        "string(id div 3) AS user_id",
        "string(id) AS case_id",
    )
    sketches_df = audience.daily_sketches(events_df)
    assert sketches_df.where("length(user_sketch) > 70000").isEmpty()
    assert all(
        map(
            is_close,
            audience.estimate_audience_between(
                sketches_df, "2025-03-02", "2025-03-03"
            ).first(),
            (300_000, 600_000),
        )
    )


@runs(integrations.approx_latency_quantiles)
def test_approx_latency_quantiles_are_within_rank_error(archive, result):
    durations = archive.select(
        """
        SELECT int_nombre, intervalo_30min, list_sort(list(int_duracion_ms)) FROM full_events
        WHERE int_duracion_ms IS NOT NULL AND ts_utc IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
        "full_events",
    )
    estimates = sorted(collect_rows(result))
    for row, (name, half_hour, values) in zip(
        estimates, collect_rows(durations), strict=True
    ):
        size = len(values)
        assert row[:3] == (name, half_hour, size)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@runs(flow.block_completion_odds)
def test_completion_probabilities_are_a_fixed_point(archive, result):
    stats_by_block = {
        block: (visits, np.array(values))
        for block, visits, *values in collect_rows(result)
    }
    absorbing_states = dict(zip(("completed", "failed", "abandoned"), np.eye(4)))
    successor_values = defaultdict(list)
    visits = "SELECT block, next_block, outcome FROM block_visits JOIN case_summaries USING (case_id)"
    for block, next_block, outcome in collect_rows(
        archive.select(visits, "block_visits", "case_summaries")
    ):
        successor_values[block].append(
            stats_by_block[next_block][1] if next_block else absorbing_states[outcome]
        )
    assert stats_by_block.keys() == successor_values.keys()
    for block, (visits, values) in stats_by_block.items():
        assert visits == len(successor_values[block])
        assert values == pytest.approx(
            np.mean(successor_values[block], axis=0) + (0, 0, 0, 1), rel=1e-9
        )


def test_abandonment_auc_and_calibration_on_held_out_days(spark, large_sample):
    predictions = models.abandonment_model(spark, large_sample.path).toArrow()
    decisions_sql = f"""
        SELECT case_id, min(ts_utc) AS decided_at, outcome != 'completed' AS unfinished
        FROM full_events JOIN case_summaries USING (case_id)
        WHERE var_emisor LIKE 'Usuario%' GROUP BY ALL HAVING decided_at >= {CUT_OFF}
    """
    assert_same_rows(
        predictions.drop_columns("risk"),
        large_sample.select(decisions_sql, "full_events", "case_summaries"),
    )
    risk = predictions["risk"].to_numpy()
    unfinished = predictions["unfinished"].to_numpy()
    roc_auc = (np.sign(risk[unfinished, None] - risk[~unfinished]).mean() + 1) / 2
    assert roc_auc >= 0.58 and abs(risk.mean() - unfinished.mean()) <= 0.06


def test_streaming_scores_from_saved_model_match_batch(spark, sample):
    scores_df = models.stream_saved_model_scores(spark, sample.path)
    decisions_sql = """
        SELECT case_id, ts_utc AS decided_at, source_file, line_no FROM full_events
        WHERE var_emisor LIKE 'Usuario%' AND ts_utc IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY case_id)
    """
    assert_same_rows(
        scores_df.drop("risk"), sample.select(decisions_sql, "full_events")
    )
    held_out_scores = dict(
        collect_rows(
            scores_df.where(col("decided_at") >= models.CUT_OFF).select(
                "case_id", "risk"
            )
        )
    )
    assert held_out_scores == pytest.approx(
        dict(
            collect_rows(
                models.abandonment_model(spark, sample.path).select("case_id", "risk")
            )
        )
    )


def test_abandonment_features_ignore_future_and_null_timestamp_events(spark):
    # Two synthetic cases that are identical up to the user's first message.
    shared_messages = [
        message(text, second, case)
        for case in "ab"
        for second, text in enumerate(
            [made_up.segment("Prepago"), typed_input_message("hola")]
        )
    ]
    extra_messages = [
        message(made_up.DEAD_END, None, "a"),
        message(typed_input_message("otra"), 1, "a"),
        message(made_up.CLOSING, 2, "a"),
    ]
    case_a, case_b = (
        abandonment.build_decision_points(
            parse_events(made_up.lines(spark, shared_messages + extra_messages))
        )
        .orderBy("case_id")
        .collect()
    )
    assert case_a.signals == case_b.signals and (
        case_a.unfinished,
        case_b.unfinished,
    ) == (False, True)


def test_routing_accuracy_and_calibration_on_held_out_days(
    spark, large_sample, tmp_path
):
    model_path = str(tmp_path / "model")
    predictions = models.free_text_routing_model(
        spark, large_sample.path, model_path=model_path
    ).toArrow()
    assert_same_rows(
        predictions.drop_columns(["predicted_block", "confidence"]),
        held_out_requests(large_sample),
    )
    accuracy = np.mean(
        predictions["actual_block"].to_numpy()
        == predictions["predicted_block"].to_numpy()
    )
    assert (
        accuracy >= 0.8
        and abs(predictions["confidence"].to_numpy().mean() - accuracy) < 0.1
    )

    texts_df = made_up.make_dataframe(
        spark, zip(["quiero pagar, ñandú", "QUIERO PAGAR, ÑANDÚ"]), "input_text string"
    )
    lowercase_row, uppercase_row = collect_rows(
        routing.route(PipelineModel.load(model_path), texts_df)
    )
    assert lowercase_row[1:] == uppercase_row[1:]


def held_out_requests(archive):
    return archive.select(
        f"SELECT * EXCLUDE ts_utc FROM routed_requests WHERE ts_utc >= {CUT_OFF}",
        "routed_requests",
    )


def test_routing_extracts_held_out_requests_from_edge_cases(spark, odd):
    predictions_df = models.free_text_routing_model(spark, odd.path)
    assert_same_rows(
        predictions_df.dropna().drop("predicted_block", "confidence"),
        held_out_requests(odd),
    )


@pytest.mark.parametrize(
    ("known", "expected"), [(0, [None, None]), (1, ["A", "A"]), (2, ["A", "B"])]
)
def test_routing_handles_empty_and_tiny_training_sets(spark, tmp_path, known, expected):
    requests_df = made_up.make_dataframe(
        spark, [("hola", "A"), ("pagar", "B")], "input_text string, actual_block string"
    )
    model = routing.train(requests_df.limit(known), str(tmp_path / "model"))
    predictions_df = routing.route(model, requests_df.repartition(2))
    assert_same_rows(
        predictions_df.select("input_text", "predicted_block"),
        zip(["hola", "pagar"], expected),
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample):
    summaries_df = spark.createDataFrame(
        large_sample.select(
            "SELECT started_at AT TIME ZONE 'UTC' AS started_at FROM case_summaries",
            "case_summaries",
        )
    )
    train_df = summaries_df.where(col("started_at") < models.CUT_OFF)
    _, actual, predicted = map(
        np.array,
        zip(*sorted(collect_rows(models.traffic_forecast(spark, large_sample.path)))),
    )
    first_start_seconds, case_count = train_df.agg(
        unix_seconds(F.min("started_at")), F.count("*")
    ).first()
    mean_baseline = case_count / (
        models.CUT_OFF.timestamp() // 1800 - first_start_seconds // 1800
    )
    assert (
        len(actual) == 192
        and abs(predicted - actual).sum() <= 0.7 * abs(mean_baseline - actual).sum()
    )
    assert [
        row[2]
        for row in sorted(
            collect_rows(forecast.forecast_case_starts(train_df, models.CUT_OFF))
        )
    ] == pytest.approx(predicted)


def test_forecast_uses_old_history(spark):
    history_end_seconds = int(models.CUT_OFF.timestamp()) - 60 * made_up.DAY
    summaries_df = spark.range(20_000).select(
        timestamp_seconds(history_end_seconds - col("id") * 60).alias("started_at")
    )
    assert (
        forecast.forecast_case_starts(summaries_df, models.CUT_OFF)
        .where("forecast_cases <= 1")
        .isEmpty()
    )


def test_journey_clusters_are_compact_and_independent_of_partitioning(spark, sample):
    visits = sample.select(
        "SELECT DISTINCT case_id, block, 1 AS seen FROM block_visits", "block_visits"
    ).to_pandas()
    vectors = visits.pivot(index="case_id", columns="block", values="seen").fillna(0)
    clusters = (
        models.journey_clusters(spark, sample.path)
        .toArrow()
        .to_pandas()
        .set_index("case_id")
        .sort_index()
    )
    squared_distances = (
        (vectors - vectors.groupby(clusters["cluster_no"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert clusters["blocks_visited"].to_dict() == vectors.sum(axis=1).to_dict()
    assert np.allclose(clusters["squared_distance"], squared_distances) and set(
        clusters["cluster_no"]
    ) == set(range(8))
    assert (
        squared_distances.sum()
        <= 0.7 * ((vectors - vectors.mean()) ** 2).sum(axis=1).sum()
    )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, shuffle_conf):
        rerun_clusters = (
            models.journey_clusters(spark, sample.path)
            .toArrow()
            .to_pandas()
            .set_index("case_id")
            .sort_index()
        )
    assert rerun_clusters.equals(clusters)


def test_fewer_journeys_than_clusters(spark):
    events_df = parse_events(
        made_up.lines(
            spark,
            (
                message(made_up.step(block), case=case)
                for case, block in enumerate("AAB")
            ),
        )
    )
    assert sorted(
        collect_rows(
            cluster_journeys(events_df)
            .groupBy("cluster_no")
            .agg(F.count("*"), F.max("squared_distance"))
            .drop("cluster_no")
        )
    ) == [(1, 0), (2, 0)]


@runs(models.message_template_mining)
def test_mined_templates_cover_all_unclassified_text(archive, result):
    templates = result.to_pylist()
    assert sum(row["records"] for row in templates) == sum(
        archive.relation("unclassified_templates")["records"].to_pylist()
    )
    assert all(
        substring in row["example"]
        for row in templates
        for substring in json.loads(row["needles"])
    )


def test_template_mining_detects_variable_tokens_and_misspellings(spark, tmp_path):
    texts = [
        f"bloque actual: {block}"
        for block in ("Pago", "Menú principal", "Baja", "Cola de espera")
    ]
    texts += [
        f"Aviso {number} enviado por {channel} hoy"
        for number, channel in enumerate(("web", "app", "sms", "app"))
    ]
    rows = [
        ("f", line_no, made_up.START, message(text))
        for line_no, text in enumerate(texts, 1)
    ]
    templates_df = models.message_template_mining(
        spark, str(made_up.write_archive(tmp_path, log_envelopes=rows))
    )
    assert_same_rows(
        templates_df.select(
            "template", "slots", "records", "needles", "proposed_event_type"
        ),
        [
            ("bloque actual: <*>", 1, 4, '["bloque actual:"]', "navigation"),
            (
                "Aviso <*> enviado por <*> hoy",
                2,
                4,
                '["Aviso","enviado por","hoy"]',
                None,
            ),
        ],
    )


@runs(models.fallback_topic_discovery)
def test_every_fallback_input_has_one_topic(archive, result):
    counts_sql = """
        SELECT input_text, count(*) AS fallbacks, count(DISTINCT case_id) AS cases FROM misunderstood_inputs GROUP BY 1
    """
    assert result["topic"].null_count == 0
    assert_same_rows(
        result.select(["input_text", "fallbacks", "cases"]),
        archive.select(counts_sql, "misunderstood_inputs"),
    )


def test_topics_group_synonyms_and_typos_and_ignore_filler_words(spark):
    expected = {
        "asesor": ["asesor", "asesor", "asesr", "quiero hablar con una persona"],
        "hola, quiero mi factura": [
            "hola, quiero mi factura",
            "hola, quiero mi factura",
            "el recibo por favor",
        ],
        "hola, quiero cancelar": ["hola, quiero cancelar"],
        "aló": ["aló", "buenas tardes"],
        "cuenta 12": ["cuenta 12", "mi cuenta 345"],
        "": [""],
    }
    inputs_df = made_up.make_dataframe(
        spark,
        [("c", "A", text) for texts in expected.values() for text in texts],
        "case_id string, block string, input_text string",
    )
    result_df = discover_topics(inputs_df).select("topic", "input_text")
    assert_same_rows(
        result_df,
        {(topic, text) for topic, texts in expected.items() for text in texts},
    )


def get_topics_by_input(spark, text_counts, **options):
    rows = [
        ("c", "A", text) for text, count in text_counts.items() for _ in range(count)
    ]
    inputs_df = made_up.make_dataframe(
        spark, rows, "case_id string, block string, input_text string"
    )
    return dict(
        collect_rows(
            discover_topics(inputs_df, **options).select("input_text", "topic")
        )
    )


def test_similar_phrases_share_topic_when_their_trigrams_are_more_frequent_elsewhere(
    spark,
):
    # These user inputs are synthetic.
    canonical = "mira deje equipo en taxi"
    variant = "mira deje e equipo en taxi"
    distractors = (
        "mira deje equipo ayer cuando salimos corriendo hacia otro pueblo bastante lejano",
        "cuanto cuesta comprar nuevo plan familiar ilimitado sobre este equipo en taxi",
    )
    actual = get_topics_by_input(
        spark, {variant: 1, canonical: 2, **dict.fromkeys(distractors, 5)}
    )
    assert actual == {
        variant: canonical,
        canonical: canonical,
        **{text: text for text in distractors},
    }


@pytest.mark.parametrize("min_likeness", [0.5, 0.8])
def test_topics_match_brute_force_pairwise_comparison(spark, monkeypatch, min_likeness):
    # The words and their typos are synthetic.
    rng, text_counts = random.Random(0), {}
    words = ["".join(rng.choices("kptaiu", k=rng.randint(4, 7))) for _ in range(40)]
    while len(text_counts) < 400:
        text = " ".join(rng.sample(words, rng.randint(1, 6)))
        for offset in rng.sample(range(len(text)), rng.randint(1, 3)):
            text_counts[f"{text[:offset]}x{text[offset:]}"] = rng.randint(1, 4)
    node_ids = {text: hashlib.sha256(text.encode()).digest() for text in text_counts}
    trigrams = {
        text: {f" {text} "[offset : offset + 3] for offset in range(len(text))}
        for text in text_counts
    }
    roots, members = {}, defaultdict(list)
    for text in sorted(
        text_counts, key=lambda t: (text_counts[t], node_ids[t]), reverse=True
    ):
        text_trigrams = trigrams[text]
        dice_scores = [
            (
                2
                * len(text_trigrams & trigrams[other])
                / (len(text_trigrams) + len(trigrams[other])),
                node_ids[other],
                other,
            )
            for other in roots
        ]
        matches = [other for other in roots if set(other.split()) == set(text.split())]
        matches += [
            other
            for similarity, _, other in sorted(dice_scores, reverse=True)
            if similarity >= min_likeness
        ]
        roots[text] = roots[matches[0]] if matches else text
        members[roots[text]].append((-text_counts[text], text))
    monkeypatch.setattr(topics, "_TILE_SIDE", 8, raising=False)
    assert get_topics_by_input(spark, text_counts, min_likeness=min_likeness) == {
        text: min(members[roots[text]])[1] for text in roots
    }


def test_intents_group_rephrasings_with_no_shared_words(spark):
    # Synthetic intents with three dissimilar phrasings each; users add filler words, make typos and switch intents.
    requests = [
        ("robaron celular", "reportar hurto", "extravié equipo"),
        ("roaming", "viajo lejos", "exterior"),
    ]
    requests += [
        tuple(f"{letter * 3}{other * 3}" for other in "xyz") for letter in "abcdef"
    ]
    rng, rows, true_intents = random.Random(0), [], {}
    for case in range(900):
        request = rng.choice(requests)
        for second in range(3):
            request = rng.choice(requests) if rng.random() < 0.1 else request
            text = rng.choice(request)[rng.random() < 0.02 :] + rng.choice(
                ("", " por favor", " URGENTE", " 123")
            )
            true_intents[len(rows)] = request
            rows.append(
                (len(rows), case if case % 50 else None, made_up.at(second), "A", text)
            )
    rows += [(-1, 1, None, None, None), (-2, 1, made_up.at(9), "A", "??")]
    intents_df = discover_intents(
        made_up.make_dataframe(spark, rows, TABLE_SCHEMAS["fallback_turns"])
    )
    predicted = dict(collect_rows(intents_df.select("turn_id", "intent")))
    assert predicted.pop(-1) is predicted.pop(-2) is None
    assert (
        len({(intent, true_intents[turn_id]) for turn_id, intent in predicted.items()})
        == len(set(predicted.values()))
        == len(requests)
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.abandonment_model, 0),
        (models.free_text_routing_model, 0),
        (models.journey_clusters, 0),
        (models.fallback_intents, 0),
        (models.traffic_forecast, 192),
    ],
)
def test_models_handle_empty_archive(spark, empty, query, rows):
    assert query(spark, empty.path).dropna().count() == rows
