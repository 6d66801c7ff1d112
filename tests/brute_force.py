"""Brute-force Python checks for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and takes the result rows and the input data directory.
"""

import hashlib
import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pytest import approx

from modelkeel.plans.catalog import named_queries, load_reference_sql, with_shared_sql
from modelkeel.plans.retrieval.queries import crack_and_chunk_documents
from modelkeel.plans.tables import FEATURES, NUMERIC_FEATURES
from tests.support import assert_same, run_sql


def shared(name, data_dir, where="true"):
    return run_sql(
        with_shared_sql(f"-- uses: {name}\nFROM {name} WHERE {where}"), data_dir
    )


def column(sql, data_dir):
    return [next(iter(row.values())) for row in run_sql(sql, data_dir)]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def split_words(text):
    return re.findall(r"\S+", text, re.ASCII)


def plain_words(text):
    return split_words(
        text.lower().translate(str.maketrans("", "", string.punctuation))
    )


def assert_importance(rows, name, table, target, method, data_dir):
    importances = {row["feature_name"]: row[name] for row in rows}
    assert sum(importances.values()) == approx(1) and min(importances.values()) >= 0
    numeric_cols = ", ".join(
        f"{feature}::DOUBLE AS {feature}" for feature in NUMERIC_FEATURES
    )
    sql = (
        f"SELECT {numeric_cols}, ({target})::DOUBLE AS y FROM {table} WHERE isfinite(y)"
    )
    df = pd.DataFrame(run_sql(sql, data_dir), dtype=float)
    for feature in NUMERIC_FEATURES:
        assert (
            importances[feature] == 0 or df[feature].nunique() > 1
        ), f"{feature} is constant"
    if len(df) >= 500:
        most_correlated = df.corr(method)["y"].drop("y").abs().idxmax()
        assert most_correlated in sorted(importances, key=importances.get)[-3:]


def attribution_drift_monitor(rows, data_dir):
    assert sorted(row["feature_name"] for row in rows) == sorted(FEATURES)
    for dataset, target in (("baseline", "label"), ("production", "prediction")):
        table = f"{dataset}_rows"
        target_expr = f"{target} = 'approve'"
        assert_importance(
            rows, f"{dataset}_importance", table, target_expr, "spearman", data_dir
        )
    ties = sorted(group_rows(rows, "production_importance").items(), reverse=True)
    gains = [
        np.mean([r["baseline_importance"] for r in tied])
        for _, tied in ties
        for _ in tied
    ]
    ideal_gains = sorted((row["baseline_importance"] for row in rows), reverse=True)
    discounts = 1 / np.log2(np.arange(len(rows)) + 2)
    ndcg = discounts @ gains / (discounts @ ideal_gains)
    assert all(
        row["ndcg"] == approx(ndcg) and row["breached"] == (ndcg < 0.9) for row in rows
    )


def top_features_by_importance(rows, data_dir):
    assert_importance(rows, "importance", "baseline_rows", "spend", "pearson", data_dir)
    ranked = sorted(rows, key=lambda row: (-row["importance"], row["feature_name"]))
    assert [row["place"] for row in ranked] == list(range(1, len(FEATURES) + 2))
    for row in rows:
        assert row["shared"] == (row["feature_name"] != "tenure")
        assert row["selected"] == (row["shared"] and row["place"] <= 3)


def top_feature_drift_monitor(rows, data_dir):
    ranked = sorted(rows, key=lambda row: row["place"])
    feature_names = [row["feature_name"] for row in ranked]
    assert [row["place"] for row in ranked] == [1, 2, 3, 4]
    assert all(a["importance"] >= b["importance"] for a, b in pairwise(ranked))
    # The labels in the standard tables are derived from these two features.
    assert set(feature_names[:2]) == {"income", "debt_ratio"}
    valid_filter = " AND ".join(
        (
            f"isfinite({name}::DOUBLE)"
            if name in NUMERIC_FEATURES
            else f"{name} IS NOT NULL"
        )
        for name in feature_names
    )
    for row in rows:
        baseline, production = (
            column(
                f"SELECT {row['feature_name']} FROM {table} WHERE {valid_filter}",
                data_dir,
            )
            for table in ("baseline_rows", "production_rows")
        )
        distance_fn = (
            normalized_wasserstein
            if row["data_type"] == "Numerical"
            else jensen_shannon
        )
        assert row["metric_value"] == approx(
            distance_fn(baseline, production), abs=1e-8
        )
        assert row["breached"] == (row["metric_value"] > 0.5)


def normalized_wasserstein(ours, theirs):
    ours, theirs = (np.sort(np.array(sample, dtype=float)) for sample in (ours, theirs))
    support = np.union1d(ours, theirs)
    p_cdf, q_cdf = (
        np.searchsorted(s, support, "right") / len(s) for s in (ours, theirs)
    )
    return np.abs(p_cdf - q_cdf)[:-1] @ np.diff(support) / max(ours.std(ddof=1), 0.001)


def jensen_shannon(ours, theirs):
    p, q = (
        Counter({v: n / len(s) for v, n in Counter(s).items()}) for s in (ours, theirs)
    )
    terms = (
        prob * math.log2(2 * prob / (p[v] + q[v]))
        for pmf in (p, q)
        for v, prob in pmf.items()
    )
    return math.sqrt(max(sum(terms) / 2, 0))


def assert_near_quantile(value, values, level, error):
    values = np.asarray(values)
    assert values.min() <= value <= values.max()
    assert (values <= value).sum() >= (level - error) * len(values) - 1
    assert (values < value).sum() <= (level + error) * len(values) + 1


def approximate_drift_screen(rows, data_dir):
    by_feature = {row["feature_name"]: row for row in rows}
    for name in NUMERIC_FEATURES:
        baseline, production = (
            np.sort(
                column(
                    f"SELECT {name}::DOUBLE AS x FROM {table} WHERE isfinite(x)",
                    data_dir,
                )
            )
            for table in ("baseline_rows", "production_rows")
        )
        if not (len(baseline) and len(production)):
            assert name not in by_feature
            continue
        row, points = by_feature[name], np.concatenate([baseline, production])
        cdfs = [
            np.searchsorted(s, points, "right") / len(s) for s in (baseline, production)
        ]
        assert row["ks_statistic"] == approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.01)
        assert (row["baseline_count"], row["target_count"]) == (
            len(baseline),
            len(production),
        )
        assert row["suspect"] == (row["ks_statistic"] > 0.1)
        assert_near_quantile(row["baseline_median"], baseline, 0.5, 0.005)
        assert_near_quantile(row["target_median"], production, 0.5, 0.005)


def approximate_latency_percentiles(rows, data_dir):
    exact = run_sql(
        """SELECT coalesce(node_id, 'Aggregate') AS node, list(duration_ms) AS durations,
                  count(DISTINCT input_row_id) AS inputs
           FROM call_log WHERE node_id IS NOT NULL AND isfinite(duration_ms)
           GROUP BY ROLLUP (node_id) ORDER BY node""",
        data_dir,
    )
    for row, expected in zip(
        sorted(rows, key=lambda row: row["node_id"]), exact, strict=True
    ):
        assert (row["node_id"], row["calls"]) == (
            expected["node"],
            len(expected["durations"]),
        )
        assert row["avg_ms"] == approx(np.mean(expected["durations"]))
        assert row["input_rows"] == approx(expected["inputs"], rel=0.05, abs=2)
        for pct in (50, 90, 99):
            assert_near_quantile(
                row[f"p{pct}_ms"], expected["durations"], pct / 100, 0.001
            )


def assemble_traces(rows, data_dir):
    in_range = "end_time >= '2025-02-27 23:55:00' AND end_time < '2025-03-02 00:02:00'"
    expected = []
    for trace_id, trace in group_rows(
        shared("valid_spans", data_dir, in_range), "trace_id"
    ).items():
        spans = {span["span_id"]: span for span in trace}
        sorted_spans = sorted(
            spans.values(), key=lambda span: (span["end_time"], span["span_id"])
        )
        roots = [span for span in sorted_spans if span["parent_id"] not in spans]
        roots.sort(key=lambda span: (span["start_time"], span["span_id"]))
        children = group_rows(sorted_spans, "parent_id")
        for rank, root in enumerate(roots):
            ends_in_window = (
                datetime(2025, 2, 28) <= root["end_time"] < datetime(2025, 3, 2)
            )
            if ends_in_window and None not in (root["input"], root["output"]):
                order, depth = walk_tree(
                    root, lambda span, tree=children: tree[span["span_id"]]
                )
                expected.append(
                    (
                        f"{trace_id}_{rank}" if len(roots) > 1 else trace_id,
                        root["span_id"],
                    )
                    + (root["user_id"], root["session_id"])
                    + (
                        root["start_time"],
                        root["end_time"],
                        root["input"],
                        root["output"],
                    )
                    + (len(order), depth, order)
                )
    assert_same([tuple(row.values())[:-1] for row in rows], expected)
    for row in rows:
        traversal = walk_tree(
            json.loads(row["root_span"]), lambda node: node["children"]
        )
        assert traversal == (row["span_order"], row["depth"])


def walk_tree(node, get_children):
    subtrees = [walk_tree(child, get_children) for child in get_children(node)]
    postorder = [span_id for ids, _ in subtrees for span_id in ids] + [node["span_id"]]
    return postorder, max((depth + 1 for _, depth in subtrees), default=0)


def fit_token_estimator(rows, data_dir):
    results = {
        r["result_id"]: r for r in shared("parsed_results", data_dir, "kind = 'text'")
    }
    assert sorted(row["result_id"] for row in rows) == sorted(results)
    estimates = {}
    for row in rows:
        result = results[row["result_id"]]
        content = bytes(sorted(result["prompt"].encode()))
        estimate = row["estimated_tokens"]
        assert (row["byte_length"], row["actual_tokens"]) == (
            len(content),
            result["prompt_tokens"],
        )
        assert (
            0 <= estimate <= len(content)
            and estimates.setdefault(content, estimate) == estimate
        )
    labelled_df = pd.DataFrame(rows).dropna().astype(float)
    lengths = labelled_df["byte_length"]
    actual = labelled_df["actual_tokens"]
    length_baseline = lengths * (lengths @ actual) / (lengths @ lengths)
    predictions = labelled_df["estimated_tokens"], length_baseline
    rmse = [((predicted - actual) ** 2).mean() ** 0.5 for predicted in predictions]
    assert rmse[0] <= rmse[1] + 0.1


def sample_for_judging(rows, data_dir):
    answers = run_sql(
        "SELECT DISTINCT trace_id, index_id, question FROM judged_answers", data_dir
    )
    by_id = {answer["trace_id"]: answer for answer in answers}
    assert all(by_id.pop(row["trace_id"]) == row for row in rows) and rows
    samples = group_rows(rows, "index_id")
    for index_id, stratum in group_rows(answers, "index_id").items():
        if len(stratum) >= 100:
            assert abs(len(samples[index_id]) - len(stratum) / 10) <= 1.5 * math.sqrt(
                len(stratum)
            )


def problem_cohorts(rows, data_dir):
    cohorts = group_rows(
        sorted(rows, key=lambda row: row["position"]), "metric", "cohort"
    )
    ratings = shared("answer_ratings", data_dir, "rating > 0")
    for metric, metric_ratings in group_rows(ratings, "metric").items():
        bad = {(r["trace_id"], r["rating"]) for r in metric_ratings if r["rating"] < 4}
        good = {
            (r["trace_id"], r["rating"]) for r in metric_ratings if r["rating"] == 5
        }
        if (len(metric_ratings) - len(bad)) / len(metric_ratings) >= 0.7:
            bad = set()
        actual = {
            name: {(r["trace_id"], r["rating"]) for r in cohorts[metric, name]}
            for name in ("bad", "good")
        }
        assert actual["bad"] == bad and actual["good"] <= good
        assert len(actual["good"]) == min(len(bad), len(good))
    for cohort in cohorts.values():
        assert [row["position"] for row in cohort] == list(range(1, len(cohort) + 1))
        assert all(a["trace_id"] < b["trace_id"] for a, b in pairwise(cohort))


def question_topics(rows, data_dir):
    predicate = "metric = 'groundedness' AND rating < 4 AND index_id IS NOT NULL AND question <> ''"
    answers = shared("answer_ratings", data_dir, predicate)
    assert sorted(row["trace_id"] for row in rows) == sorted(
        row["trace_id"] for row in answers
    )
    for group in group_rows(rows, "index_id").values():
        assert len(group_rows(group, "question")) == len(
            group_rows(group, "question", "topic")
        )
        clustered = [row for row in group if row["topic"] != "disparate"]
        assert len(group) >= 10 or not clustered
        for topic, topic_rows in group_rows(clustered, "topic").items():
            vocabulary = {
                word for row in topic_rows for word in plain_words(row["question"])
            }
            assert len(topic_rows) >= len(group) * 15 // 100
            assert len(topic.split(" ")) <= 3 and set(topic.split(" ")) <= vocabulary
        if len(group) >= 200:
            word_sets = [
                (row["topic"], set(plain_words(row["question"]))) for row in clustered
            ]
            similarities = {True: [], False: []}
            for (topic, left), (other_topic, right) in combinations(word_sets, 2):
                similarities[topic == other_topic].append(
                    len(left & right) / len(left | right)
                )
            assert np.mean(similarities[True]) >= 2 * np.mean(similarities[False])


def index_action_analyzer(rows, data_dir):
    scored = shared(
        "answer_ratings", data_dir, "rating > 0 AND score > 0 AND question <> ''"
    )
    by_index = group_rows(scored, "index_id", "metric")
    assert len(group_rows(rows, "index_id")) == len(rows)
    for row in rows:
        assert (
            row["metric"] in row["violated_metrics"] and 0.95 < row["confidence"] <= 1
        )
        rated = [
            r
            for metric in row["violated_metrics"]
            for r in by_index[row["index_id"], metric]
        ]
        bad_scores = {r["trace_id"]: r["score"] for r in rated if r["rating"] < 4}
        assert (
            0 < row["bad_samples"] <= len(bad_scores) and 0 < row["good_samples"] <= 20
        )
        assert min(bad_scores.values()) < 3


def sample_random(rows, data_dir):
    samples = group_rows(
        sorted(rows, key=lambda row: row["record_id"]), "dataset", "split"
    )
    splits = group_rows(run_sql("FROM bench_records", data_dir), "dataset", "split")
    for split_key, records in splits.items():
        questions = {record["record_id"]: record["question"] for record in records}
        assert [row["line_no"] for row in samples[split_key]] == list(
            range(len(records) // 4)
        )
        for row in samples[split_key]:
            assert row["question"] == questions.pop(row["record_id"])
            assert row["file_rows"] == len(records)


def few_shot_prompts(rows, data_dir):
    sql = "FROM bench_records WHERE task = 'choice' AND question <> '' AND answers[1] <> ''"
    records = {record["record_id"]: record for record in run_sql(sql, data_dir)}
    test_ids = [key for key, record in records.items() if record["split"] == "test"]
    assert sorted(row["record_id"] for row in rows) == sorted(test_ids)
    for row in rows:
        query = records[row["record_id"]]
        prompt = ""
        turns = [("system", "Answer with one letter.")]
        assert len(set(row["shot_ids"])) == len(row["shot_ids"]) == 3
        for shot in map(records.get, row["shot_ids"]):
            assert (shot["dataset"], shot["split"]) == (query["dataset"], "train")
            assert shot["question"] != query["question"]
            prompt += f"{shot['question']}\nAnswer: {shot['answers'][0]}\n\n"
            turns += [
                ("user", f"{shot['question']}\nAnswer: "),
                ("assistant", shot["answers"][0]),
            ]
        text = f"{query['question']}\nAnswer: "
        assert (row["prompt"], row["completion"]) == (
            prompt + text,
            query["answers"][0],
        )
        assert [tuple(m.values()) for m in row["messages"]] == [*turns, ("user", text)]
        assert row["prompt_length"] == len(split_words(prompt + text))


def dataset_fingerprint(rows, data_dir):
    splits = run_sql(
        """SELECT dataset, split, count(*) AS records, list(struct_pack(task, question, context,
                  choices, answers, turns, messages, entry_point) ORDER BY record_id) AS content
           FROM bench_records GROUP BY ALL ORDER BY dataset, split""",
        data_dir,
    )
    rows = sorted(rows, key=lambda row: (row["dataset"], row["split"]))
    pairs = list(zip(rows, splits, strict=True))
    for row, split in pairs:
        assert row["records"] == split["records"]
        assert re.fullmatch("[0-9a-f]{64}", row["fingerprint"])
    for (row, split), (other_row, other_split) in combinations(pairs, 2):
        same_content = split["content"] == other_split["content"]
        assert (row["fingerprint"] == other_row["fingerprint"]) == same_content


def prepare_multiple_choice(rows, data_dir):
    def clean(text):
        normalized = text.strip(string.whitespace).replace(" [title]", ". ")
        return "".join(re.split(r"\[[^\n]*?]", normalized)).replace("  ", " ")

    expected = []
    sql = "FROM bench_records WHERE task = 'choice' AND question IS NOT NULL"
    for record in run_sql(sql, data_dir):
        choices = record["choices"] or []
        answer = (record["answers"] or [None])[0]
        by_label = dict(zip(string.ascii_uppercase, choices))
        if len(choices) <= 26 and None not in choices and answer in by_label:
            texts = (
                clean(record["question"]),
                clean(by_label[answer]),
                sorted(map(clean, choices)),
            )
            expected.append((record["record_id"], *texts))
    actual = [
        (r["record_id"], r["query"], r["answer_text"], sorted(r["choices"]))
        for r in rows
    ]
    assert sorted(actual) == sorted(expected)
    for row in rows:
        index = row["choices"].index(row["answer_text"])
        assert (row["answer_index"], row["answer_label"]) == (
            index + 1,
            chr(ord("A") + index),
        )


def redact_requests(rows, data_dir):
    results = run_sql(
        "SELECT result_id, request FROM scoring_results ORDER BY 1", data_dir
    )
    for row, result in zip(
        sorted(rows, key=lambda row: row["result_id"]), results, strict=True
    ):
        try:
            request = json.loads(result["request"])
        except ValueError:
            request = None
        if not isinstance(request, dict):
            assert tuple(row.values()) == (result["result_id"], None, [], [])
            continue
        redacted = sorted(set(request) & {"input", "messages", "prompt", "transcript"})
        assert json.loads(row["redacted_request"]) == request | dict.fromkeys(
            redacted, "REDACTED"
        )
        assert row["redacted_fields"] == redacted
        assert row["kept_fields"] == sorted(set(request) - set(redacted))


def rouge_scores(rows, data_dir):
    def f_measure(ours, theirs):
        unmatched, overlap = list(theirs), 0
        for ngram in ours:
            if ngram in unmatched:
                unmatched.remove(ngram)
                overlap += 1
        return overlap and 2 * overlap / (len(ours) + len(theirs))

    def rouge_l(ours, theirs):
        lcs = np.zeros(len(theirs) + 1)
        theirs = np.array(theirs, object)
        for word in ours:
            lcs[1:] = np.maximum.accumulate(
                np.maximum(lcs[1:], lcs[:-1] + (theirs == word))
            )
        return float(lcs[-1] and 2 * lcs[-1] / (len(ours) + len(theirs)))

    summaries = run_sql("FROM bench_records WHERE task = 'summary'", data_dir)
    answers = {
        r["record_id"]: [a for a in r["answers"] or [] if a is not None]
        for r in summaries
    }
    expected = []
    for result in shared("parsed_results", data_dir):
        pred = plain_words(result["prediction"])
        scores = [
            (
                f_measure(pred, a),
                f_measure([*pairwise(pred)], [*pairwise(a)]),
                rouge_l(pred, a),
            )
            for a in map(plain_words, answers.get(result["record_id"], []))
        ]
        if scores:
            expected.append(
                (result["result_id"], result["model"], *map(max, zip(*scores)))
            )
    assert_same([tuple(row.values()) for row in rows], expected)


def load_labelled_passages(data_dir):
    passages = shared(
        "usable_vectors", data_dir, "kind = 'passage' AND label IS NOT NULL"
    )
    return {passage["text_id"]: passage for passage in passages}


def clustering_quality(rows, data_dir):
    passages = load_labelled_passages(data_dir)

    def inertia(key):
        groups = (
            [passages[r["text_id"]]["v"] for r in g]
            for g in group_rows(rows, key).values()
        )
        return sum(np.var(vectors, axis=0).sum() * len(vectors) for vectors in groups)

    def entropy(*keys):
        probabilities = [
            len(group) / len(rows) for group in group_rows(rows, *keys).values()
        ]
        return -sum(p * math.log(p) for p in probabilities)

    assert sorted(row["text_id"] for row in rows) == sorted(passages)
    assert set(group_rows(rows, "cluster")) <= set(
        range(len(group_rows(rows, "label")))
    )
    assert len(rows) < 300 or inertia("cluster") <= 1.1 * inertia("label")
    entropy_sum = entropy("label") + entropy("cluster")
    expected = (
        2 * (entropy_sum - entropy("label", "cluster")) / entropy_sum
        if entropy_sum
        else 1
    )
    assert all(row["v_measure"] == approx(expected, abs=1e-9) for row in rows)


def embedding_probe(rows, data_dir):
    splits = group_rows(load_labelled_passages(data_dir).values(), "split")
    classes = group_rows(splits["train"], "label")
    centroids = {
        label: np.mean([p["v"] for p in g], axis=0) for label, g in classes.items()
    }
    assert sorted(row["text_id"] for row in rows) == sorted(
        p["text_id"] for p in splits["test"]
    )
    accuracy = np.mean([row["predicted_label"] == row["label"] for row in rows])
    assert all(row["accuracy"] == approx(accuracy) for row in rows)
    assert all(row["predicted_label"] in centroids for row in rows)
    nearest_centroid_correct = [
        p["label"]
        == min(centroids, key=lambda label: math.dist(centroids[label], p["v"]))
        for p in splits["test"]
    ]
    assert (
        len(splits["train"]) < 300
        or accuracy >= np.mean(nearest_centroid_correct) - 0.08
    )


def frechet_distance(rows, data_dir):
    corpora = group_rows(shared("usable_vectors", data_dir, "kind = 'image'"), "corpus")
    real = np.array([image["v"] for image in corpora.pop("real", [])])
    assert sorted(row["corpus"] for row in rows) == sorted(corpora)
    for row in rows:
        generated = np.array([image["v"] for image in corpora[row["corpus"]]])
        assert (row["real_count"], row["generated_count"]) == (
            len(real),
            len(generated),
        )
        if min(len(real), len(generated)) < 2:
            assert row["distance"] is None
            continue
        cov_r, cov_g = np.cov(real.T), np.cov(generated.T)
        trace_sqrt = np.sqrt(np.linalg.eigvals(cov_r @ cov_g).real.clip(0)).sum()
        shift = math.dist(real.mean(axis=0), generated.mean(axis=0)) ** 2
        assert row["distance"] == approx(
            shift + np.trace(cov_r + cov_g) - 2 * trace_sqrt, abs=1e-6
        )


def error_tree(rows, data_dir):
    nodes = {row["node_id"]: row for row in rows}
    for node, row in nodes.items():
        samples = shared("decided", data_dir, row["condition"])
        assert (row["row_count"], row["errors"]) == (
            len(samples),
            sum(s["wrong"] for s in samples),
        )
        assert row["error_rate"] == approx(row["errors"] / row["row_count"])
        assert node < 16 and (row["row_count"] >= 20 or node == 1)
        sizes = [
            nodes[child]["row_count"]
            for child in (2 * node, 2 * node + 1)
            if child in nodes
        ]
        assert (len(sizes), sum(sizes)) == (
            (0, 0) if row["is_leaf"] else (2, row["row_count"])
        )
    leaves = [nodes[node] for node in sorted(nodes) if nodes[node]["is_leaf"]]
    for flag_col, sign in (("is_worst", -1), ("is_best", 1)):
        top_leaves = sorted(
            leaves, key=lambda leaf, sign=sign: sign * leaf["error_rate"]
        )[:3]
        assert all(row[flag_col] == (row in top_leaves) for row in rows)

    def impurity(size, errors):
        return errors * (size - errors) / size

    df = pd.DataFrame(shared("decided", data_dir))
    root = nodes[1]
    min_impurity = root_impurity = impurity(root["row_count"], root["errors"])
    for feature in FEATURES:
        stats = df.groupby(feature)["wrong"].agg(["size", "sum", "mean"])
        left = (
            stats if feature in NUMERIC_FEATURES else stats.sort_values("mean")
        ).cumsum()
        left = left[left["size"].between(20, len(df) - 20)]
        right_impurity = impurity(len(df) - left["size"], root["errors"] - left["sum"])
        min_impurity = min(
            [min_impurity, *(impurity(left["size"], left["sum"]) + right_impurity)]
        )
    leaf_impurity = sum(impurity(leaf["row_count"], leaf["errors"]) for leaf in leaves)
    assert len(df) < 1000 or root_impurity - leaf_impurity >= 0.8 * (
        root_impurity - min_impurity
    )


def treatment_effects(rows, data_dir):
    valid_rows = run_sql(
        """SELECT segment, spend, [offer::INT, 1, age, income, debt_ratio, is_member::INT] AS x
           FROM baseline_rows
           WHERE segment IS NOT NULL AND list_count(x) = 6 AND isfinite(list_sum(x) + spend)""",
        data_dir,
    )
    segments = group_rows(valid_rows, "segment")
    assert sorted(row["segment"] for row in rows) == sorted(segments)
    for row in rows:
        x, y = (
            np.array([r[name] for r in segments[row["segment"]]])
            for name in ("x", "spend")
        )
        assert (row["row_count"], row["treated"]) == (len(x), x[:, 0].sum())
        if min(row["treated"], len(x) - row["treated"]) < 10:
            assert tuple(row.values())[3:] == (None, None, None, False)
            continue
        pinv = np.linalg.pinv(x)
        variance = ((y - x @ (pinv @ y)) ** 2).sum() / (
            len(x) - np.linalg.matrix_rank(x)
        )
        effect = pinv[0] @ y
        margin = 1.959964 * math.sqrt(variance * pinv[0] @ pinv[0])
        interval = approx([effect - margin, effect, effect + margin], abs=1e-4)
        assert [row["ci_lower"], row["effect"], row["ci_upper"]] == interval
        assert row["recommend"] == (effect > 5)


def refresh_vector_index(rows, data_dir):
    snapshots = {"v1": {}, "v2": {}}
    for file in run_sql("FROM stored_files", data_dir):
        if match := re.fullmatch(
            r"docs/(v[12])/(.*\.(?:md|txt|html|py))", file["path"]
        ):
            words = split_words(file["content"].decode())
            for start in range(0, len(words), 768):
                digest = hashlib.sha256(" ".join(words[start : start + 768]).encode())
                snapshots[match[1]][f"{match[2]}#{start // 768}"] = digest.hexdigest()
    old, new = snapshots.values()
    assert sorted(row["chunk_id"] for row in rows) == sorted(old | new)
    embeddings_by_hash = {}
    old_hashes = set(old.values())
    for row in rows:
        old_hash = old.get(row["chunk_id"])
        new_hash = new.get(row["chunk_id"])
        change = "unchanged" if old_hash == new_hash else "updated"
        assert row["action"] == (
            "added" if not old_hash else "deleted" if not new_hash else change
        )
        assert row["content_hash"] == (new_hash or old_hash)
        assert row["embedded"] == (new_hash is not None and new_hash not in old_hashes)
        assert (row["embedding"] is None) == (new_hash is None)
        assert (
            embeddings_by_hash.setdefault(new_hash, row["embedding"])
            == row["embedding"]
        )


def table_context_chunks(rows, data_dir):
    expected = []
    for table in (
        "customer",
        "orders",
        "lineitem",
        "part",
        "supplier",
        "nation",
        "region",
    ):
        for position, field in enumerate(run_sql(f"DESCRIBE {table}", data_dir)):
            name = field["column_name"]
            top_values_sql = f"""SELECT left({name}, 100) FROM {table} WHERE {name} IS NOT NULL
                GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 3"""
            samples = (
                column(top_values_sql, data_dir)
                if field["column_type"] == "VARCHAR"
                else []
            )
            expected.append((table, name, position, samples))
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(expected)
    for row in rows:
        expected_substrings = [
            row["table_name"],
            row["column_name"],
            *row["sample_values"],
        ]
        assert all(text in row["content"] for text in expected_substrings)


def generate_qa_pairs(rows, data_dir):
    chunks = group_rows(
        run_sql(load_reference_sql(crack_and_chunk_documents), data_dir),
        "source",
        "chunk_no",
    )
    assert (
        len(group_rows(rows, "source", "chunk_no"))
        == len(rows)
        == min(100, len(chunks))
    )
    for row in rows:
        assert row["context"] == chunks[row["source"], row["chunk_no"]][0]["content"]
        assert row["question"] and row["answer"]
    styles = Counter(row["style"] for row in rows)
    assert (
        len(styles) == min(4, len(rows))
        and max(styles.values()) - min(styles.values()) <= 1
    )


def approximate_vector_search(rows, data_dir):
    by_kind = group_rows(shared("usable_vectors", data_dir), "kind")
    index_by_id = {
        passage["text_id"]: index for index, passage in enumerate(by_kind["passage"])
    }
    passages = np.array([passage["v"] for passage in by_kind["passage"]])
    passages /= np.linalg.norm(passages, axis=1, keepdims=True)
    hits = group_rows(rows, "query_id")
    true_positives = 0
    for query in by_kind["query"]:
        cosines = passages @ query["v"] / np.linalg.norm(query["v"])
        top_k = sorted(
            hits.pop(query["text_id"]), key=lambda h: (-h["cosine"], h["passage_id"])
        )
        assert [h["place"] for h in top_k] == list(
            range(1, len(group_rows(top_k, "passage_id")) + 1)
        )
        expected = [cosines[index_by_id[h["passage_id"]]] for h in top_k]
        assert [h["cosine"] for h in top_k] == approx(expected, abs=1e-8) and len(
            top_k
        ) <= 10
        true_positives += sum(expected >= np.sort(cosines)[-10:][0] - 1e-6)
    assert not hits and true_positives >= 0.9 * len(by_kind["query"]) * min(
        10, len(passages)
    )


search_stored_cells = approximate_vector_search


def multi_signal_monitor(rows, data_dir):
    defaults = {"deployment": "", "feature_name": "", "threshold_value": 0.25}
    (row_count,) = column("SELECT count(*)::DOUBLE FROM production_rows", data_dir)
    count_metric = {
        "metric_name": "RowCount",
        "metric_value": row_count,
        "threshold_value": None,
    }
    expected = [defaults | count_metric | {"signal": "data_quality", "breached": False}]
    for signal in (
        "data_drift",
        "prediction_drift",
        "data_quality",
        "model_performance",
    ):
        signal_rows = run_sql(
            load_reference_sql(named_queries()[f"{signal}_monitor"]), data_dir
        )
        expected += [defaults | row | {"signal": signal} for row in signal_rows]
    assert_same(rows, [{name: row[name] for name in rows[0]} for row in expected])


def answer_from_documents(rows, data_dir):
    def embed(text):
        counts = np.bincount(
            [sum(word.encode()) % 32 for word in split_words(text)], minlength=32
        )
        return counts / np.linalg.norm(counts)

    chunks = run_sql(load_reference_sql(crack_and_chunk_documents), data_dir)
    chunks = {
        f"{c['source']}#{c['chunk_no']}": c | {"v": embed(c["content"])} for c in chunks
    }
    answers = run_sql(
        "SELECT trace_id, index_id, question FROM judged_answers", data_dir
    )
    questions = {
        row["trace_id"]: row for row in answers if split_words(row["question"] or "")
    }
    assert sorted(row["trace_id"] for row in rows) == sorted(questions)
    for row in rows:
        _, index_id, question = questions[row["trace_id"]].values()
        candidates = [
            n for n in chunks if index_id is not None and n.startswith(f"{index_id}/")
        ]
        cosines = {n: chunks[n]["v"] @ embed(question) for n in candidates}
        assert row["cosines"] == approx(
            sorted(cosines.values(), reverse=True)[:3], abs=1e-8
        )
        assert row["cosines"] == approx(
            [cosines[n] for n in row["chunk_ids"]], abs=1e-8
        )
        blocks = [
            "Content: {content}\nSource: {url}".format(**chunks[n])
            for n in row["chunk_ids"]
        ]
        prompt = "\n\n".join([*blocks, question])
        assert row["answer"] == hashlib.sha256(prompt.encode()).hexdigest()
        assert row["hits"] == len(set(row["chunk_ids"]))


def rag_chat_metrics(rows, data_dir):
    def rating(ours, theirs):
        return min(1 + len(set(ours) & set(theirs)), 5) if ours and theirs else None

    sql = """SELECT DISTINCT trace_id, ground_truth, question, answer, context FROM judged_answers
        WHERE question <> '' AND answer <> '' AND context <> ''"""
    expected = []
    for trace_id, truth, *texts in map(dict.values, run_sql(sql, data_dir)):
        question, answer, context, reference = map(plain_words, [*texts, truth or ""])
        overlap = (Counter(answer) & Counter(reference)).total()
        f1 = 2 * overlap / len(answer + reference) if answer + reference else 1.0
        scores = (
            rating(answer, context),
            rating(question, answer),
            rating(question, context),
        )
        expected.append(
            (trace_id, *scores, *((answer == reference, f1) if truth else (None, None)))
        )
    assert_same([tuple(row.values()) for row in rows], expected)


COMPLETE_CASE_FILTER = """segment IS NOT NULL AND offer IS NOT NULL AND age IS NOT NULL
    AND is_member IS NOT NULL AND isfinite(spend) AND isfinite(income) AND isfinite(debt_ratio)"""


def estimate_ols_effects(data_dir):
    """Return each segment's row count and OLS coefficients for `offer` and `is_member`.

    A coefficient is None if its treatment or control group has fewer than 10 rows.
    """
    regressors = ["offer", "is_member", "age", "income", "debt_ratio"]
    valid_rows = run_sql(f"FROM baseline_rows WHERE {COMPLETE_CASE_FILTER}", data_dir)
    effects = {}
    for segment, group in group_rows(valid_rows, "segment").items():
        design = np.array(
            [[*(row[name] for name in regressors), 1] for row in group], float
        )
        coefs = np.linalg.lstsq(design, [row["spend"] for row in group])[0]
        min_arm_sizes = np.minimum(design.sum(axis=0), len(group) - design.sum(axis=0))
        effects[segment] = len(group), *(
            coefs[n] if min_arm_sizes[n] >= 10 else None for n in (0, 1)
        )
    return effects


def best_treatments(rows, data_dir):
    effects = estimate_ols_effects(data_dir)
    assert sorted(row["segment"] for row in rows) == sorted(effects)
    for segment, size, offer, member, best, net_gain in map(dict.values, rows):
        assert (size, offer, member) == approx(effects[segment], abs=1e-5)
        gains = {"none": 0, "offer": (offer or 0) - 5, "is_member": (member or 0) - 8}
        assert (best, net_gain) == (
            max(gains, key=gains.get),
            approx(max(gains.values())),
        )


def treatment_policy_tree(rows, data_dir):
    effects = estimate_ols_effects(data_dir)
    gain = {segment: (offer or 5) - 5 for segment, (_, offer, _) in effects.items()}
    policy_gain, counts = 0, Counter()
    for leaf in rows:
        where = f"{COMPLETE_CASE_FILTER} AND {leaf['condition']}"
        segments = column(f"SELECT segment FROM baseline_rows WHERE {where}", data_dir)
        assert 1 <= leaf["node_id"] <= 7 and leaf["row_count"] == len(segments) >= 2
        assert leaf["treat"] == (leaf["effect"] > 5)
        policy_gain += sum(map(gain.get, segments)) * leaf["treat"]
        counts.update(segments)
    assert counts == {segment: size for segment, (size, *_) in effects.items()}
    assert policy_gain >= 0.9 * sum(
        max(gain[segment], 0) * size for segment, size in counts.items()
    )


def held_out_feature_importance(rows, data_dir):
    df = pd.DataFrame(run_sql("FROM baseline_rows WHERE isfinite(spend)", data_dir))
    importance = {row["feature_name"]: row["importance"] for row in rows}
    (loss,) = {row["base_loss"] for row in rows}
    assert sorted(importance) == sorted([*FEATURES, "offer", "row_id"])
    assert all(
        importance[name] == 0 for name in importance if df[name].nunique(False) == 1
    )
    numeric_df = (
        df[list(NUMERIC_FEATURES)]
        .astype(float)
        .replace([math.inf, -math.inf], math.nan)
    )
    r2 = numeric_df.loc[:, numeric_df.nunique() > 1].corrwith(df["spend"]) ** 2
    variance = df["spend"].var()
    if len(df) >= 5000:
        assert (
            loss <= 2 * variance * (1 - r2.max())
            and abs(importance["row_id"]) <= loss / 20
        )
        assert 1 <= importance[r2.idxmax()] / (variance * r2.max()) <= 3


def prediction_contributions(rows, data_dir):
    prod_df = pd.DataFrame(run_sql("SELECT DISTINCT * FROM production_rows", data_dir))
    prod_df = prod_df.set_index("inference_id").sort_index()
    actual = pd.DataFrame(rows)
    contribs = actual.pivot(
        index="inference_id", columns="feature_name", values="contribution"
    )
    outputs = actual.groupby("inference_id")[["prediction", "base_value"]].mean()
    assert list(contribs.index) == list(prod_df.index) and sorted(contribs) == sorted(
        FEATURES
    )
    assert np.allclose(
        contribs.sum(axis=1), outputs["prediction"] - outputs["base_value"]
    )
    assert outputs["base_value"].mean() == approx(outputs["prediction"].mean())
    train_df = pd.DataFrame(
        run_sql("FROM baseline_rows WHERE isfinite(spend)", data_dir)
    )
    numeric_df = train_df[list(NUMERIC_FEATURES)].astype(float)
    corrs = (
        numeric_df.loc[:, numeric_df.nunique() > 1]
        .rank()
        .corrwith(train_df["spend"].rank())
    )
    top_col = corrs.abs().idxmax()
    assert contribs.abs().mean().idxmax() == top_col
    assert (
        contribs[top_col].corr(prod_df[top_col].astype(float).rank()) / corrs[top_col]
        > 0.6
    )


def forest_treatment_effects(rows, data_dir):
    _check_mean_effect(rows, data_dir, "offer::INT", "is_member IS NOT NULL", cost=5)


def dose_effects(rows, data_dir):
    _check_mean_effect(rows, data_dir, "amount::DOUBLE", "true", cost=0.01)


def _check_mean_effect(rows, data_dir, treatment, condition, cost):
    """Assert that all valid rows are present and their mean effect is near the OLS estimate."""
    valid_rows = run_sql(
        f"""SELECT row_id, spend, [{treatment}, 1, age, income, debt_ratio] AS x FROM baseline_rows
            WHERE segment IS NOT NULL AND {condition}
              AND list_count(x) = 5 AND isfinite(list_sum(x) + spend)""",
        data_dir,
    )
    assert sorted(row["row_id"] for row in rows) == sorted(
        row["row_id"] for row in valid_rows
    )
    estimates = [row for row in rows if row["effect"] is not None]
    assert all(row["ci_lower"] < row["effect"] < row["ci_upper"] for row in estimates)
    assert all(row["recommend"] == (row["effect"] > cost) for row in estimates)
    design, spend = (
        np.array([row[name] for row in valid_rows]) for name in ("x", "spend")
    )
    pinv = np.linalg.pinv(design)
    std_err = np.linalg.norm(pinv[0] * (spend - design @ (pinv @ spend)))
    assert len(estimates) > 0.9 * len(rows)
    assert np.mean([row["effect"] for row in estimates]) == approx(
        pinv[0] @ spend, abs=3 * std_err
    )


def individual_treatment_effects(rows, data_dir):
    inputs = run_sql(
        """SELECT row_id, segment, offer::INT AS t, [age, income, debt_ratio, is_member::INT] AS x,
                  spend + t * (income - 45000) / 2000 AS y
           FROM baseline_rows
           WHERE segment IS NOT NULL AND list_count(x) = 4 AND isfinite(list_sum(x) + y)
           ORDER BY row_id""",
        data_dir,
    )
    df = pd.DataFrame(inputs)
    actual = pd.DataFrame(rows).sort_values("row_id", ignore_index=True)
    arms = df.groupby("segment")["t"]
    estimable = (
        np.minimum(arms.transform("sum"), arms.transform(lambda t: sum(1 - t))) >= 10
    )
    assert (
        actual["row_id"].equals(df["row_id"])
        and (actual["effect"].notna() == estimable).all()
    )
    assert (actual["recommend"] == (actual["effect"] > 5)).all()
    if len(df) < 5000:
        return
    x = np.column_stack((pd.get_dummies(df["segment"]), list(df["x"]))).astype(float)
    x /= np.abs(x).max(axis=0)
    design = np.hstack((x, x * df[["t"]].to_numpy()))
    pinv = np.linalg.pinv(design)
    mse = ((df["y"] - design @ (pinv @ df["y"])) ** 2).mean()
    effect_pinv, x = pinv[x.shape[1] :], x[estimable]
    effects = x @ (effect_pinv @ df["y"])
    actual = actual[estimable]
    ci_widths = (
        2 * 1.96 * np.sqrt(mse * ((x @ (effect_pinv @ effect_pinv.T)) * x).sum(axis=1))
    )
    assert math.sqrt(((actual["effect"] - effects) ** 2).mean()) <= 0.1 * effects.std()
    assert (
        0.7
        <= (actual["ci_upper"] - actual["ci_lower"]).mean() / ci_widths.mean()
        <= 1.5
    )


def normalize_vectors(rows):
    vectors = np.array([row["v"] for row in rows])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def related_passages(rows, data_dir):
    hits = group_rows(rows, "passage_id")
    passages = shared("usable_vectors", data_dir, "kind = 'passage'")
    for corpus in group_rows(passages, "corpus").values():
        ids, true_positives = [row["text_id"] for row in corpus], 0
        for text_id, cosines in zip(
            ids, normalize_vectors(corpus) @ normalize_vectors(corpus).T, strict=True
        ):
            candidates = {
                key: sim
                for key, sim in zip(ids, cosines, strict=True)
                if key != text_id
            }
            top_k = sorted(
                hits.pop(text_id, []), key=lambda h: (-h["cosine"], h["neighbor_id"])
            )
            exact_top_k = sorted(candidates.values())[-10:]
            expected = [candidates.pop(hit["neighbor_id"]) for hit in top_k]
            assert [hit["place"] for hit in top_k] == list(
                range(1, len(exact_top_k) + 1)
            )
            assert [hit["cosine"] for hit in top_k] == approx(expected, abs=1e-8)
            true_positives += sum(sim >= exact_top_k[0] - 1e-6 for sim in expected)
        assert true_positives >= 0.9 * len(ids) * min(10, len(ids) - 1)
    assert not hits


def topics_by_meaning(rows, data_dir):
    by_id = {row["text_id"]: row for row in rows}
    questions = shared("usable_vectors", data_dir, "kind = 'query'")
    assert len(rows) == len(questions)
    for corpus in group_rows(
        [q | by_id[q["text_id"]] for q in questions], "corpus"
    ).values():
        topics, labels = group_rows(corpus, "topic_no"), np.array(
            [q["topic_no"] for q in corpus]
        )
        tf = {
            topic_no: Counter(
                word for q in topic_rows for word in plain_words(q["content"] or "")
            )
            for topic_no, topic_rows in topics.items()
        }
        corpus_tf = sum(tf.values(), Counter())
        assert all(q["keywords"] == [] for q in topics.pop(-1, []))
        assert sorted(topics) == list(range(len(topics) * (len(corpus) >= 10)))
        for topic_no, topic_rows in topics.items():
            idf = {
                word: math.log(1 + corpus_tf.total() / corpus_tf[word])
                for word in tf[topic_no]
            }
            ranked = sorted(
                (-round(tf[topic_no][word] * w, 9), word) for word, w in idf.items()
            )
            assert all(
                q["keywords"] == [word for _, word in ranked[:5]] for q in topic_rows
            )
            assert len(topic_rows) >= len(corpus) * 15 // 100
        cosines = (normalize_vectors(corpus) @ normalize_vectors(corpus).T)[
            np.triu_indices(len(corpus), 1)
        ]
        left, right = (labels[indices] for indices in np.triu_indices(len(corpus), 1))
        assert (left == right)[cosines > 1 - 1e-12].all()
        if len(corpus) >= 40:
            assert 2 * (labels >= 0).sum() >= len(corpus)
            assert (
                cosines[(left == right) & (left >= 0)].mean() >= cosines.mean() + 0.04
            )


def word_edit_distance(ours, theirs):
    offsets = distances = np.arange(len(theirs) + 1)
    for word in ours:
        substitution_costs = distances[:-1] + [word != other for other in theirs]
        distances = np.minimum(distances + 1, np.append(math.inf, substitution_costs))
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return int(distances[-1])


def custom_evaluator_scores(rows, data_dir):
    sql = """-- uses: parsed_results
        SELECT model, r.dataset, prediction, answers[1] AS answer
        FROM parsed_results r JOIN bench_records USING (record_id)
        WHERE kind = 'text' AND task IN ('summary', 'translation') AND answer IS NOT NULL"""
    sums = defaultdict(lambda: np.zeros(3, int))
    for result in run_sql(with_shared_sql(sql), data_dir):
        prediction = split_words(result["prediction"])
        reference = split_words(result["answer"])
        for group in ("run", result["model"], result["dataset"]), (
            "model",
            result["model"],
            "",
        ):
            sums[group] += 1, word_edit_distance(prediction, reference), len(reference)
    expected = [
        (*g, *s.tolist(), float(s[1] / s[2]) if s[2] else None) for g, s in sums.items()
    ]
    assert_same([tuple(row.values()) for row in rows], expected)
