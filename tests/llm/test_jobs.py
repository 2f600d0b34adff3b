"""The stored-table jobs and every stage of the corpus pipeline, on small tables made up here, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from test_operators import naive_leaks, naive_personal_data, prose
from tidemart.llm import pages, reports

DOCUMENTS = "doc_id long, text string, lang string, n_chars int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, every third one with made-up insults, then copies, benchmark passages, personal data and odd rows."""
    rng = random.Random(11)
    insult = lambda text: " ".join(w if i % 9 else "gruntwort" + rng.choice("abcdef") for i, w in enumerate(text.split()))
    made = [insult(t) if i % 3 == 0 else t for i, t in enumerate(prose(rng, 80) for _ in range(420))]
    item = prose(rng, 25)
    made += [made[1], made[1] + " end", f"{prose(rng, 40)} {item} {prose(rng, 40)}", prose(rng, 60) + " jo@mail.example.org or 10.1.2.3 or +44 20 7946 0958", None, "", " \n", "ka"]
    return dict(enumerate(made)), item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """A data folder with those texts, labels of most, one benchmark item, two pages and some vectors."""
    rows, item = texts
    path = tmp_path_factory.mktemp("corpus")
    vectors = np.random.default_rng(5).normal(size=(60, 8)).tolist()
    tables = {
        "documents": ([(i, t, "en", len(t or "")) for i, t in rows.items()], DOCUMENTS),
        "labels": ([(i, int("|" in (t or "")), int("gruntwort" in (t or ""))) for i, t in rows.items() if i < 420], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
        "pages": ([(1, "u", f"<nav>Menu</nav><article><p>{item}, and more.</p></article>"), (2, None, None)], "page_id long, url string, html string"),
        "embeddings": ([*enumerate(vectors), (60, None), (61, [0.0] * 8)], "vec_id long, embedding array<double>"),
    }
    for name, (made, schema) in tables.items():
        spark.createDataFrame(made, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_token_digests(spark, folder, texts, library):
    found = by_id(reports.token_digests(spark, folder))
    for i, text in texts[0].items():
        ids = library.encode(text or "", add_eos=True)
        assert found[i][1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_personal_data_spans(spark, folder, texts):
    found = by_id(reports.personal_data_spans(spark, folder))
    for i, text in texts[0].items():
        spans = naive_personal_data(text or "")
        counts = tuple(sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone"))
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert found[i][1:] == (*counts, sha(listed), listed)
    assert sum(r.n_email + r.n_ip + r.n_phone for r in found.values()) == 3


def test_benchmark_leaks(spark, folder, texts):
    rows, item = texts
    found = by_id(reports.benchmark_leaks(spark, folder))
    for i, text in rows.items():
        n_words, n_hit, items = naive_leaks(text, [(1, item)])
        assert found[i][1:] == (n_words, n_hit, len(items), sha(",".join(items)), n_hit > 0)
    assert [i for i, r in found.items() if r.contaminated] == [422]


def test_near_duplicate_groups(spark, folder, texts):
    found = by_id(reports.near_duplicate_groups(spark, folder))
    assert {i for i, r in found.items() if r.component_id != i} == {420, 421}
    assert {found[i].component_id for i in (1, 420, 421)} == {1} and len(found) == len(texts[0])


def test_classified_documents(spark, folder, texts):
    rows = texts[0]
    toxic = by_id(reports.toxicity_scores(spark, folder))
    quality = by_id(reports.quality_scores(spark, folder))
    for found, parts, rest, threshold in ((toxic, 5, 0, 0.5), (quality, 4, 2, 0.7)):
        assert found.keys() == rows.keys()
        for i, r in found.items():
            assert r.held_out == (fold(i, parts) == rest) and 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
    held = [i for i in range(420) if toxic[i].held_out]
    assert np.mean([toxic[i].predicted == ("gruntwort" in rows[i]) for i in held]) > 0.95


def test_labels_of_held_out_rows_are_not_learnt(spark, folder, tmp_path):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    turned = labels.withColumn("toxic", F.when(reports.label_fold(5) == 0, 1 - labels.toxic).otherwise(labels.toxic))
    turned.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    scores = [{i: r.score for i, r in by_id(reports.toxicity_scores(spark, str(path))).items()} for path in (folder, tmp_path)]
    assert scores[0] == scores[1]


def test_language_model_scores(spark, folder, texts):
    split = {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in texts[0].items()}
    learned = [w for i, words in split.items() if fold(i, 7) != 2 for w in [*words, None]]
    counts = {w: learned.count(w) for w in set(learned)}
    found = by_id(reports.language_model_scores(spark, folder))
    for i, words in split.items():
        tokens = [*words, None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(learned) + len(counts) + 1)) for w in tokens)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 7) == 2, len(tokens), sum(w in counts for w in tokens), len(learned))
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_page_texts_and_nearest_embeddings(spark, folder, texts):
    found = by_id(reports.page_texts(spark, folder), "page_id")
    whole = f"{texts[1]}, and more."
    assert {i: r[1:] for i, r in found.items()} == {1: ("u", whole, len(whole)), 2: (None, "", 0)}
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 60").collect()}
    near = {(r.query_id, r["rank"]): r.vec_id for r in reports.nearest_embeddings(spark, folder).collect()}
    for query in (0, 20, 40):
        best = sorted((i for i in vectors if i != query), key=lambda i: (-(vectors[query] @ vectors[i]), i))[:20]
        assert [near[query, rank] for rank in range(1, 21)] == best
    assert len(near) == 60


def test_extracting_from_no_pages(spark):
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_keeps_what_each_stage_should_keep(spark, folder, texts, library):
    rows = texts[0]
    found = by_id(corpus_pipeline.run(spark, folder))
    toxic = {i for i, r in by_id(reports.toxicity_scores(spark, folder)).items() if r.predicted}
    assert found.keys() == rows.keys() - toxic - {420, 421, 422}
    masked = rows[423].replace("jo@mail.example.org or 10.1.2.3 or +44 20 7946 0958", "<EMAIL> or <IP> or <PHONE>")
    for i, r in found.items():
        assert list(r.ids) == library.encode(masked if i == 423 else rows[i] or "", add_eos=True) and r.n_tokens == len(r.ids)


def test_near_duplicate_stage_tells_rows_apart_by_id_and_text(spark):
    rng = random.Random(3)
    one, two, three, four = (prose(rng, 50) for _ in range(4))
    rows = [(5, one), (7, one), (7, two), (7, two), (None, three), (None, three), (None, four), (9, four), (8, None), (8, None), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in rows], DOCUMENTS).repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, one), (7, two), (None, three), (9, four), (8, None), (None, None), (3, "")}
    assert kept.count() == 7


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_masking_stage_counts_characters_where_asked(spark):
    docs = spark.createDataFrame([(1, "to jo@mail.example.org", "en", 22)], DOCUMENTS)  # a made-up address
    assert corpus_pipeline.mask_personal_data(spark, docs, "").first() == (1, "to <EMAIL>", "en", 10)
    assert corpus_pipeline.mask_personal_data(spark, docs.select("doc_id", "text"), "").first() == (1, "to <EMAIL>")
