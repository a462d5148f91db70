"""Tests for quality rules, the quality classifier and toxicity. All texts and insults are fake."""

import math
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quaytally.llm import quality_ranking, quality_rules, toxicity
from quaytally.llm.quality_rules import Rule
from quaytally.llm.toxicity import Lexicon
from tests.brute_force import collect_rows, table
from tests.llm import made_up
from tests.llm.made_up import (
    make_df,
    junk,
    prose,
    with_clashing_columns,
    split_words,
    write_tables,
)


def compute_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def labelled_dir(spark, large_dir, tmp_path_factory) -> str:
    """Repartition the large sample into several files so that all cores are used."""
    data_dir = tmp_path_factory.mktemp("labelled")
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{large_dir}/{name}").repartition(8).write.parquet(
            str(data_dir / name)
        )
    return str(data_dir)


def test_quality_metrics_match_reference(corpus):
    spark, data_dir = corpus
    expected = {
        row["doc_id"]: compute_base_metrics(row["text"])
        for row in table(data_dir, "documents")
    }

    rows = collect_rows(quality_rules.check_quality_rules(spark, data_dir))
    assert len(rows) == len(expected)
    for row in rows:
        assert expected[row["doc_id"]].items() <= row.items()
        assert row["kept"] == (not row["failed_rules"]) and not (
            row["kept"] and row["base_failed"]
        )


def test_each_rule_rejects_only_violating_text(spark):
    lines = [prose(seed, 12) for seed in range(10)]
    half_repeated = prose(3, 50) + " on the quay" * 16 + " on the"
    cases = {
        prose(1, 50): [],
        prose(1, 49): ["too_short"],
        half_repeated: [],
        half_repeated + " quay": ["repeated_phrases"],
        prose(2) + " " + "x" * 900: ["word_length"],
        prose(2) + " " + "#" * 13: ["symbols"],
        re.sub(r"\w{5,}", lambda match: match[0].upper(), prose(2)): ["capitals"],
        " ".join(word for word in prose(2).split() if len(word) > 5): ["stop_words"],
        prose(2).replace("\n", " ") + "\nHome" * 4: ["repeated_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}.. " for line in lines): ["ellipsis_lines"],
    }
    docs = make_df(spark, list(enumerate(cases))).orderBy("doc_id")
    failed_rules_df = docs.select(
        quality_rules.evaluate_rules(F.col("text"))["failed_rules"]
    )
    assert [row[0] for row in failed_rules_df.collect()] == list(cases.values())


def test_rules_plan_is_single_projection_without_python_udfs(spark, sample_dir, capsys):
    quality_rules.check_quality_rules(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_filter_by_custom_rules_preserves_columns_and_duplicates(spark):
    rows = [(1, prose(1, 60))] * 2 + [
        (None, prose(2, 70)),
        (3, prose(3, 71)),
        (4, None),
    ]
    docs = with_clashing_columns(make_df(spark, rows))
    filtered_df = quality_rules.filter_by_rules(
        docs, [Rule("too_long", "n_words", maximum=70)]
    )
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


@pytest.mark.parametrize(
    "job, label, folds, fold, cut",
    [
        (quality_ranking.classify_quality, "quality", 4, 2, 0.7),
        (toxicity.score_toxicity, "toxic", 5, 0, 0.5),
    ],
    ids=["quality", "toxicity"],
)
class TestClassifiers:
    def test_predicts_held_out_labels(
        self, spark, labelled_dir, job, label, folds, fold, cut
    ):
        labels = pd.DataFrame(table(labelled_dir, "labels"))
        rows = pd.DataFrame(collect_rows(job(spark, labelled_dir))).merge(labels)
        assert list(rows.held_out) == [
            zlib.crc32(b"%d" % n) % folds == fold for n in rows.doc_id
        ]
        assert (
            rows.score.between(0, 1).all()
            and (rows.predicted == (rows.score >= cut)).all()
        )
        # Some junk texts are labelled toxic although they no longer contain a toxic word.
        held_out = rows[
            rows.held_out & ~((label == "toxic") & (rows.toxic > rows.quality))
        ]
        recalls = (
            (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
        )
        assert len(recalls) == 2 and recalls.min() >= 0.97
        all_held_out = rows[rows.held_out]
        assert (all_held_out.predicted == all_held_out[label]).groupby(
            all_held_out[label]
        ).mean().min() > 0.9

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, sample_dir, tmp_path, job, label, folds, fold, cut
    ):
        labels = table(sample_dir, "labels")
        for row in labels:
            if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold:
                row[label] = 1 - row[label]
        flipped_dir = write_tables(
            tmp_path,
            documents=[
                (row["doc_id"], row["text"]) for row in table(sample_dir, "documents")
            ],
            labels=[tuple(row.values()) for row in labels],
        )
        original_df = job(spark, sample_dir).select("doc_id", "score")
        flipped_df = job(spark, flipped_dir).select("doc_id", "score")
        assert dict(original_df.collect()) == pytest.approx(dict(flipped_df.collect()))

    @pytest.mark.parametrize("labelled", ["nothing", "one_kind", "both_kinds"])
    def test_scores_every_edge_case_row(
        self, spread_spark, tmp_path, job, label, folds, fold, cut, labelled
    ):
        docs = made_up.make_edge_case_documents()
        docs += [
            docs[20],
            docs[20],
            (None, prose(1), None),
            (docs[21][0], junk(1), None),
        ]
        docs += [(1000 + n, f"{junk(n)} grozzle {n} grozzle", None) for n in range(12)]
        labels = {
            "nothing": [(None, 1, 1), (docs[20][0], None, None)],
            "one_kind": [(doc[0], 1, 0) for doc in docs],
            "both_kinds": [
                (n, int(n < 1000), int(n >= 1000)) for n in range(-160, 1100)
            ]
            * 2,
        }
        rows = job(
            spread_spark,
            write_tables(tmp_path, documents=docs, labels=labels[labelled]),
        )
        rows = rows.collect()
        assert Counter(row.doc_id for row in rows) == Counter(doc[0] for doc in docs)
        assert all(0 <= row.score <= 1 for row in rows)
        if labelled != "both_kinds":
            assert {row.predicted for row in rows} == {int(label == "quality")}


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    weights = np.array([3.0, -2.0, 0.0])
    left, right = rng.random((2, 20_000, 3))
    left_wins = rng.random(20_000) < 1 / (1 + np.exp((right - left) @ weights))
    comparisons = zip(left.tolist(), right.tolist(), left_wins)
    pairs = [(a, b) if wins else (b, a) for a, b, wins in comparisons] + [
        (None, [0.0, 0.0, 0.0])
    ]
    preferences = spark.createDataFrame(
        pairs, "winner ARRAY<DOUBLE>, loser ARRAY<DOUBLE>"
    )
    fitted = quality_ranking.fit_bradley_terry(preferences, max_pairs=20_000)
    assert fitted == pytest.approx(weights, abs=0.15)


def test_quality_features_match_reference(spark):
    def compute_features(text: str) -> list[float]:
        metrics = compute_base_metrics(text)
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        n_words = len(words)
        n_chars = metrics["word_chars"]
        stop_words = {
            form for word in quality_rules.STOP_WORDS for form in (word, word.title())
        }
        ratios = [
            (n_words, n_words + 50),
            (n_words, n_chars),
            (metrics["n_symbols"], n_chars),
            (sum(map(str.isupper, text)), n_chars),
            (sum(char in "0123456789" for char in text), n_chars),
            (text.count("!") + text.count("?"), n_chars),
            (sum(word in stop_words for word in words), n_words),
            (metrics["n_repeat_words"], n_words),
            (n_words - len(set(words)), n_words),
            (
                sum(word == next_word for word, next_word in zip(words, words[1:])),
                n_words,
            ),
            (metrics["n_dup_lines"], len(lines)),
            (sum(split_words(line)[0][0] in "-*" for line in lines), len(lines)),
            (sum(line.rstrip().endswith("...") for line in lines), len(lines)),
        ]
        return [count / total if total else 0 for count, total in ratios]

    texts = [text or "" for text in made_up.EDGE_CASE_TEXTS]
    texts += [*map(junk, range(8)), prose(1), "- a\n* b"]
    docs = make_df(spark, list(enumerate(texts))).orderBy("doc_id")
    actual = docs.select(quality_ranking.quality_features(F.col("text"))).collect()
    assert np.array(actual)[:, 0] == pytest.approx(
        np.array([compute_features(text) for text in texts])
    )


def test_bradley_terry_matches_full_batch_gradient_descent(spark):
    rng = random.Random(2)
    pairs = [
        ([rng.random() + 0.2, rng.random()], [rng.random(), 0.6]) for _ in range(150)
    ]
    differences, weights = [[a - b for a, b in zip(*pair)] for pair in pairs], [
        0.0,
        0.0,
    ]
    for _ in range(1500):
        errors = [
            1 / (1 + math.exp(math.fsum(np.multiply(weights, row))))
            for row in differences
        ]
        gradient = np.dot(errors, differences) / len(pairs)
        weights = weights + 8 * (
            gradient - quality_ranking.RIDGE_PENALTY * np.array(weights)
        )
    preferences = spark.createDataFrame(
        pairs, "winner ARRAY<DOUBLE>, loser ARRAY<DOUBLE>"
    )
    assert quality_ranking.fit_bradley_terry(preferences, 150) == pytest.approx(
        weights, abs=1e-4
    )


def test_max_pairs_scales_with_max_examples(spark, monkeypatch):
    limits = []
    monkeypatch.setattr(
        quality_ranking,
        "fit_bradley_terry",
        lambda _, max_pairs: limits.append(max_pairs),
    )
    corpus = spark.createDataFrame(
        [(1, [0.5])], "doc_id BIGINT, features ARRAY<DOUBLE>"
    )
    quality_ranking.fit_quality_model(
        corpus, make_df(spark, [(1, 1)], "labels"), max_examples=10**6
    )
    assert limits == [quality_ranking.PAIRS_PER_EXAMPLE * 10**6]


def test_threshold_is_corpus_quantile_and_keeps_ties(spark):
    feature_values = [n / 100 for n in range(100)] + [0.3]
    rows = [(n, [value], "mine") for n, value in enumerate(feature_values)]
    corpus = spark.createDataFrame(
        rows, "doc_id BIGINT, features ARRAY<DOUBLE>, is_good STRING"
    )
    labels = make_df(spark, [(0, 0), (1, 0), (98, 1), (99, 1)], "labels")

    model = quality_ranking.fit_quality_model(corpus, labels, reject_share=0.305)
    filtered_df = corpus.where(
        quality_ranking.quality_score(F.col("features"), model) >= 0.7
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(30, 101))


def test_model_filters_unseen_documents(spark):
    train_df = make_df(spark, [(n, prose(n) if n < 40 else junk(n)) for n in range(60)])
    labels = make_df(spark, [(n, int(n < 40)) for n in range(60)], "labels")
    corpus = train_df.withColumn(
        "features", quality_ranking.quality_features(F.col("text"))
    )
    model = quality_ranking.fit_quality_model(corpus, labels)

    unseen_df = make_df(
        spark, [(n, prose(n) if n < 110 else junk(n)) for n in range(100, 120)]
    )
    filtered_df = quality_ranking.filter_by_model(
        with_clashing_columns(unseen_df), model
    )
    assert sorted((row.doc_id, row.score) for row in filtered_df.collect()) == [
        (n, "mine") for n in range(100, 110)
    ]


def test_term_density_counts_obfuscated_terms_and_skips_exceptions(spark):
    lexicon = Lexicon(
        {
            "grozzle": 1.0,
            "snib*": 0.5,
            "snibbet": 0.75,
            "wet sock": 2.0,
            "flil": 4.0,
            "mal*": 8.0,
        },
        exceptions=["Grozzle-berry pie", "snibling"],
    )
    weights = {
        "you GROZZLE, you grozzle!!": 2,
        "gr0zzl3 gr0zz1e 5n!b $nibs": 3,
        "gr\u043ezzl\u0435 \uff47\uff52ozzle gro\u200bzzle": 3,
        "g\u0336r\u0336ozzle gro\ufe0fz\u200ezle": 2,
        "SN\u0130BBET": 0.75,
        "@grozzle grozzle!you $nibbet@grozzle": 3.75,
        "gr\xf4zzl\xe9 S\u039d\u0399B GRO\u0396\u0396LE": 2.5,
        "f1il fl1l f111 f!i1": 16,
        "fiil flll maiden": 0,
        "wet!sock, but a grozzle@berry pie": 2,
        "grozzles ungrozzle": 0,
        "snibbet": 0.75,
        "wet,\nsock": 2,
        "a grozzle berry pie for the snibling": 0,
        "grozzle berry pie grozzle": 1,
        "": 0,
        None: 0,
        "calm " * 100_000 + "grozzle": 1,
    }
    docs = with_clashing_columns(make_df(spark, list(enumerate(weights)))).orderBy(
        "doc_id"
    )
    text = F.col("text")
    scores_df = docs.select(
        toxicity.term_density(text, lexicon), toxicity.toxicity_score(text, lexicon)
    )
    for (density, score), (text, weight) in zip(
        scores_df.collect(), weights.items(), strict=True
    ):
        n_words = len(toxicity.fold(text).split())
        assert density * (n_words + toxicity.LENGTH_PRIOR) == pytest.approx(
            weight
        ), text[:40]
        assert score == pytest.approx(density / (density + lexicon.threshold))


def test_fold_does_not_map_numbers_or_punctuation_to_letters():
    assert (
        toxicity.fold("In 2024, ¡H3LL0!! it's $5 — Café$$$")
        == "in 2024 hello it s 5 café$$$"
    )


@pytest.fixture(scope="module")
def learned(spark, labelled_dir) -> tuple[Lexicon, pd.DataFrame]:
    """Return the lexicon learned from the large sample and the labelled held-out documents."""
    docs = spark.read.parquet(f"{labelled_dir}/documents.parquet")
    labels = spark.read.parquet(f"{labelled_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    held_out = docs.join(labels.where(is_held_out), "doc_id").select(
        "doc_id", "text", "toxic"
    )
    return toxicity.learn_lexicon(docs, labels.where(~is_held_out)), held_out.toPandas()


OBFUSCATIONS = {
    "none": lambda word: word,
    "mention": lambda word: f"@{word}",
    "run_on": lambda word: f"{word}!you",
    "accents": lambda word: word.translate(
        str.maketrans("aeiou", "\xe4\xe9\xee\xf6\xfa")
    ),
    "greek": lambda word: word.upper().translate(str.maketrans("HMNYZ", "ΗΜΝΥΖ")),
    "digits": lambda word: word[0]
    + word[1:].translate(str.maketrans("aeilo", "43110")),
}


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_obfuscation_keeps_recall_high_and_false_positives_low(
    spark, learned, disguise
):
    lexicon, held_out = learned
    terms = "|".join(term.replace("*", r"\w*") for term in lexicon.weights)
    texts = held_out.text.str.replace(
        rf"(?i)\b(?:{terms})\b",
        lambda match: OBFUSCATIONS[disguise](match[0]),
        regex=True,
    )
    docs = make_df(spark, list(zip(held_out.toxic, texts)))
    is_flagged = toxicity.toxicity_score(F.col("text"), lexicon) >= 0.5
    flag_rates = dict(
        docs.groupBy("doc_id").agg(F.avg(is_flagged.cast("int"))).collect()
    )
    assert (
        flag_rates[1] > 0.9 and flag_rates[0] <= 1 / (held_out.toxic == 0).sum() + 1e-9
    )


def test_automaton_matches_brute_force_term_search(spark, learned):
    lexicon, held_out = learned
    char_variants = defaultdict(str, {"i": "1!", "l": "1!", "s": "$", "a": "@"})
    for letter in map(chr, range(0xE0, 0x180)):
        char_variants[unicodedata.normalize("NFD", letter)[0]] += letter

    def find_spans(term: str, folded: str) -> list[tuple[int, int]]:
        pattern = "".join(f"[{char}{char_variants[char]}]" for char in term.rstrip("*"))
        end = "" if term.endswith("*") else "(?![^ !$@])"
        return [
            match.span(1)
            for match in re.finditer(f"(?<![^ !$@])(?=({pattern}){end})", folded)
        ]

    def compute_density(text: str) -> float:
        folded = toxicity.fold(text)
        max_weights = Counter()
        exception_ranges = [
            range(*span)
            for phrase in lexicon.exceptions
            for span in find_spans(phrase, folded)
        ]
        for term, weight in lexicon.weights.items():
            for start, _ in find_spans(term, folded):
                if not any(start in span for span in exception_ranges):
                    max_weights[start] = max(max_weights[start], weight)
        return max_weights.total() / (
            max(len(folded.split()), 1) + toxicity.LENGTH_PRIOR
        )

    rng = random.Random(3)
    toxic, clean = (held_out.text[held_out.toxic == label].tolist() for label in (1, 0))
    texts = toxic + clean[:100]
    texts += [
        re.sub(r"\w+", lambda m: rng.choice([*OBFUSCATIONS.values()])(m[0]), t)
        for t in toxic
    ]
    docs = make_df(spark, list(enumerate(texts))).orderBy("doc_id")
    actual = [
        row[0]
        for row in docs.select(toxicity.term_density(F.col("text"), lexicon)).collect()
    ]
    assert (
        actual == pytest.approx([compute_density(text) for text in texts])
        and max(actual) > 0.01
    )


def test_lexicon_learns_words_and_stems_but_ignores_near_duplicates(spark):
    def make_toxic_text(seed: int) -> str:
        words = prose(seed).split()
        for i in range(10, 120, 20):
            words[i] = "grozzle" if i < 50 else "snib" + "aeiouy"[(seed + i // 20) % 6]
        return " ".join(words)

    clean = [
        prose(n) + f" snibling{n % 2 * 's'} {prose(-n, 1)}" * (n < 8)
        for n in range(300)
    ]
    near_duplicates = [f"{make_toxic_text(1)} wharf {n}" for n in range(60)]
    texts = clean + [make_toxic_text(n) for n in range(400, 430)] + near_duplicates
    labels = make_df(
        spark, [(n, None, int(n >= 300)) for n in range(len(texts))], "labels"
    )

    docs = with_clashing_columns(make_df(spark, list(enumerate(texts))))
    lexicon = toxicity.learn_lexicon(docs, with_clashing_columns(labels))
    assert lexicon.weights["grozzle"] > 0.99 and lexicon.weights["snib*"] > 0.99
    assert "wharf" not in lexicon.weights and "snibling" in lexicon.exceptions
