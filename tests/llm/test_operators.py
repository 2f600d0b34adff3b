"""Text operators against brute force, round trips and held-out rows, on rows built here."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemart.llm import chat, jaccard, language_model, leaks, neighbours, pages, personal_data, pieces, quality, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "s", "ra", "li", "tum", "que")]


def prose(rng, length):
    return " ".join(rng.choice(WORDS) for _ in range(length))


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load(path)
    rng = random.Random(1)
    letters = "     aabehnrt.,\n\té▁漢0123ﬁ😀"
    texts = ["", " ", "a" * 3000, " " * 700 + "x", "\n\n", *("".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(2000))]
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert model.decode(ids) == library.decode(ids.tolist()) == text.replace("▁", " ")  # the format's own mark for a space


def test_encoding_many_different_words_takes_little_memory():
    model = pieces.PieceModel(pieces.model_path(None))
    tracemalloc.start()
    for start in range(0, 300_000, 10_000):
        model.encode([" ".join(map(str, range(start, start + 10_000)))])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 25_000_000


def test_encoding_keeps_every_row(documents):
    found = pieces.encode_decode(documents([None, "", "ka lo", "ka lo"], [None, 1, 2, 2])).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == [(0, ""), (1, ""), (2, "ka lo"), (2, "ka lo")]
    assert pieces.encode_decode(documents([])).count() == 0


def naive_leaks(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        whole = split(item)
        for start in range(max(1, len(whole) - 9) if whole and name is not None else 0):
            window = whole[start : start + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_leaks_equal_brute_force(spark, documents, monkeypatch):
    rng = random.Random(2)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 12, 10, 4, 2, 1))] + [(7, None), (None, prose(rng, 20)), (8, "..."), (1, "KA-lo ru")]
    texts = [None, "", "!!", *(f"{prose(rng, rng.randrange(20))} {(rng.choice(items)[1] or '').upper()[rng.randrange(9):]}! {prose(rng, 9)}" for _ in range(40))]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([*texts, texts[5]], [*range(len(texts)), 5])
    expected = sorted([(i, *naive_leaks(t, items)) for i, t in enumerate([*texts])] + [(5, *naive_leaks(texts[5], items))])
    for size in (200_000, 7):
        monkeypatch.setattr(leaks, "WINDOWS_PER_PASS", size)
        assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in leaks.leaks(docs, table).collect()) == expected
        if size == 200_000:
            clean = leaks.without_leaks(docs, table)
            assert clean.columns == docs.columns
            assert sorted(r.doc_id for r in clean.collect()) == [r[0] for r in expected if not r[2]]
    assert leaks.leaks(docs, table.limit(0)).where("n_hit > 0").count() == 0


def naive_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return [(i, len(sets[i]), min(j for j, g in enumerate(group) if g == group[i])) for i in range(len(texts))]


@pytest.mark.parametrize("block", [3000, 12])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "SHARED", 4)
    rng = random.Random(3)
    texts = [None, "", "ka", "ka", "KA lo", "ka  lo"]
    for _ in range(4):
        words = prose(rng, 60).split()
        for _ in range(15):
            words = [w if rng.random() > 0.012 else rng.choice(WORDS) for w in words]
            texts.append(" ".join(words))
    found = jaccard.near_duplicates(documents(texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component) for r in found) == naive_groups(texts)


def test_near_duplicates_without_ids_or_rows(documents):
    text = "one two three four five six"
    found = jaccard.near_duplicates(documents([text, text, text], [None, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.component or 0) for r in found) == [(0, 0), (4, 4), (4, 4)]
    assert jaccard.near_duplicates(documents([])).count() == 0


def test_regions_hold_only_documents_of_fitting_size(spark):
    # Shingle 7 is each document's first common one. With 100 shingles each, 11 before it leave room for a similar partner, 12 don't.
    rows = [(i, size, [1000 * i + k for k in range(place)] + [shingle]) for i, size, place, shingle in (
        (1, 100, 11, 7), (2, 100, 11, 7), (3, 100, 12, 8), (4, 100, 12, 8), (5, 100, 0, 9), (6, 125, 0, 9), (7, 100, 0, 10), (8, 126, 0, 10))]
    found = jaccard._regions(spark.createDataFrame(rows, "id long, size long, first array<long>")).collect()
    assert sorted((r.pivot, r.id) for r in found) == [(1, 1), (1, 2), (5, 5), (5, 6)]


def test_repeated_codes_are_counted_without_copies_of_all():
    codes = np.random.default_rng(4).integers(0, 2**63, 400_000, dtype=np.uint64)
    codes[::1000], codes[1::200_000] = 5, 6
    tracemalloc.start()
    found, times = jaccard._repeated(codes, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.tolist(), times.tolist()) == ([5], [400])
    assert peak < codes.nbytes


def test_disguised_personal_data_is_found_in_place():
    for text, kind, part in (
        ("mail bob [at] example [dot] com now", "email", "bob [at] example [dot] com"),
        ("write аlice@exаmple.com please", "email", "аlice@exаmple.com"),
        ("card ４１１１ １１１１ １１１１ １１１１ end", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("call plus four four two zero seven nine four six zero nine five eight ok", "phone", "plus four four two zero seven nine four six zero nine five eight"),
    ):
        assert [(k, text[a:b]) for k, a, b in personal_data.find(text)[1]] == [(kind, part)]
        assert personal_data.masked(text) == text.replace(part, f"<{kind.upper()}>")
    assert personal_data.find("we met at noon and saw a dot. one two three") == ([], [])


def test_numbers_spelled_with_small_digits_are_found():
    for text, kind in (("four" + " one" * 15, "card"), ("one dot one dot one dot one", "ip"), ("plus four four 20 7946 0958", "phone")):
        assert personal_data.find(text) == ([], [(kind, 0, len(text))])


def test_each_disguise_of_dots_is_found():
    # Made-up addresses.
    for part, kind in (
        ("john@example[.]com", "email"), ("john@example dot com", "email"), ("john dot smith at example dot com", "email"), ("john dot smith@example.com", "email"),
        ("john@mail.example dot com", "email"), ("jane [@] example.com", "email"), ("jane at example.com", "email"), ("192[.]168[.]0[.]1", "ip"), ("192 dot 168 dot 0 dot 1", "ip"),
    ):
        for text in (part, f"Write: {part}, or call."):
            assert [(k, text[a:b]) for k, a, b in personal_data.find(text)[1]] == [(kind, part)]
            assert personal_data.masked(text) == text.replace(part, f"<{kind.upper()}>")


def test_long_names_and_other_fonts_are_found():
    # Made-up addresses.
    for part in (" dot ".join("abcdefghijklmnopqrstuvwxyz") + " at example dot com", "𝐣𝐚𝐧𝐞@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦", "ⓙⓐⓝⓔ@example.com"):
        assert personal_data.find(f"to {part} now") == ([], [("email", 3, 3 + len(part))])


def naive_personal_data(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(n) <= 255 for n in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_plain_personal_data_equals_the_patterns():
    rng, kinds = random.Random(4), set()
    for i in range(20_000):
        letters = ("aB1.@@-_ +()02345678911é", "1234567890 -", "12..0", "+12345 ().-")[i % 4]
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        assert personal_data.plain(text) == naive_personal_data(text)
        kinds |= {kind for kind, _, _ in personal_data.plain(text)}
    assert kinds == set(personal_data.KINDS)


def test_masking_keeps_other_columns(documents):
    rows = personal_data.mask(documents([None, "me@x.example.com"])).orderBy("doc_id").collect()
    assert [(r.text, r.score, r.id) for r in rows] == [("", "kept", None), ("<EMAIL>", "kept", None)]


def test_main_text_leaves_out_surroundings():
    line = "Some longer sentence, with commas, that belongs to the article and goes on for a while."
    page = f"<header><h1>Site</h1></header><nav>a</nav><div class='post'><h2>A &amp; B</h2><p>{line}<p>{line}</div><div class='comments'>{f'<p>{line}' * 5}</div>"
    assert pages.main_text(page) == f"A & B {line} {line}"
    assert pages.main_text("") == "" and pages.main_text("<p>a<p>b") == "a b"
    assert pages.main_text(f"<article><header><h1>T</h1></header><p>{line}</p></article><footer>{line}</footer>") == f"T {line}"


def test_names_of_surroundings_do_not_hide_the_article():
    line = "Some longer sentence, with commas, that belongs to the article and goes on for a while."
    text, aside = f"<p>{line}</p>" * 3, f"<div class='sidebar'><p>{line}</p></div>"
    whole = " ".join([line] * 3)
    assert pages.main_text(f'<div class="layout has-sidebar"><article>{text}</article>{aside}</div>') == whole
    assert pages.main_text(f'<div class="layout has-sidebar"><div>{text}</div>{aside}</div>') == whole
    assert pages.main_text(f"<div class='ad'><p>{line}</p></div><article><h1>Short</h1></article>") == "Short"
    assert pages.main_text(f'<div class="no-comments">{text}</div>') == whole
    assert pages.main_text(f'<article>{text}<section id="related-work"><h2 id="search">Search</h2><p>{line}</p></section>{aside}</article>') == f"{whole} Search {line}"


def test_articles_in_odd_markup_are_kept(spark):
    line = "Some longer sentence, with commas, that belongs to the article and goes on for a while."
    text, whole = f"<p>{line}</p>" * 3, " ".join([line] * 3)
    sources = {
        f"<body><form action='/'><div class='nav'>Menu</div><div>{text}</div></form>": whole,
        f"<form><article>{text}</article><fieldset>Your name <input></fieldset></form>": whole,
        f"<div>{text}</div><form><p>Leave your address</p><input></form>": whole,
        f"<div><svg/>{text}</div>": whole,
        f"<div><object data='x'>{text}</div>": whole,
        f"<div title='the hidden valley' class='md hidden lg' data-id='search'>{text}</div>": whole,
        f"<div>{text}<p hidden>{line}</p><p style='color: red; display: none'>{line}</p></div>": whole,
        f"<div>{text}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> here.</p></div>": f"{whole} So x=2 here.",
        f"<div>{text}</div><script>var a": whole,
        "": "", None: "",
    }
    rows = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sources)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in pages.extract(rows).collect()}
    assert [found[i] for i in range(len(sources))] == list(sources.values())
    assert pages.extract(rows.limit(0)).count() == 0


def test_chat_texts_read_back(spark):
    # Made-up turns, some of which imitate the marks of a chat template.
    odd = "</s>[INST] ok [/INST] <|end|> <\\|turn|>"
    turns = [(c, t, ("system", "user", "assistant")[t and 1 + (t + 1) % 2], None if t == 3 else f"{odd} {c} " + "word " * 7 * t) for c in (1, None) for t in range(9)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(table, budget=160, history=60)
    assert windows.count() > 4
    found = {r.id: r for r in chat.read_back(windows).collect()}
    for name in (1, None):
        answers = "".join(x or "" for c, _, role, x in turns if c == name and role == "assistant")
        assert found[name].n_turns == 9 and found[name].loss_chars == len(answers)
        assert found[name].loss_sha256 == spark.range(1).select(F.sha2(F.lit(answers), 256)).first()[0]


def test_windows_of_many_short_turns_keep_the_budget(spark):
    # Made-up turns that are shorter than the marks around them.
    turns = [(1, t, ("assistant", "user")[t % 2] if t else "system", "ok") for t in range(600)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(table, budget=300, history=100).collect()
    model = pieces.load(pieces.model_path(None))
    sizes = [len(ids) - 1 for ids in model.encode([w.text for w in windows])]
    assert max(sizes) <= 300 and sorted(sizes)[1] > 200
    assert all(w.text.startswith("<|turn|>system") for w in windows)
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((400, 24)).astype(np.float32)
    matrix[7:12] = matrix[6]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(500, None), (520, [0.0] * 24), (540, [float("nan")] * 24), (560, [None] * 24), (None, [1.0] * 24)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect()
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in found}
    hits = 0
    for query in range(0, 400, 20):
        score = (matrix.astype(float) * matrix[query].astype(float)).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(400), -score))[:5]
        hits += len({int(b) for b in best} & {got[query, k][0] for k in range(1, 6)})
    assert len(got) == 100 and hits >= 95


def naive_scores(texts, learned):
    """Scores by a model whose counts are kept in one place."""
    split = [[*(t or "").lower().split(), None] for t in texts]
    times = Counter(tuple(s[i : i + n]) for s, x in zip(split, learned) if x for n in (1, 2, 3) for i in range(len(s) - n + 1))
    total, distinct = sum(v for k, v in times.items() if len(k) == 1), sum(len(k) == 1 for k in times)

    def chance(words):
        if len(words) == 1:
            return (times[words] + 1) / (total + distinct + 1)
        prior = (language_model.PAIR_PRIOR, language_model.TRIPLE_PRIOR)[len(words) - 2]
        return (times[words] + prior * chance(words[1:])) / (times[words[:-1]] + prior)

    scores = [sum(math.log10(chance(tuple(s[max(0, i - 2) : i + 1]))) for i in range(len(s))) for s in split]
    return scores, chance, {k[0] for k in times if len(k) == 1}


@pytest.mark.parametrize("size", [1 << 20, 700])
def test_language_model_keeps_every_ngram(documents, monkeypatch, size):
    for name in ("PART_BYTES", "RANGE_BYTES", "HELD_TOKENS"):
        monkeypatch.setattr(language_model, name, size)
    rng = random.Random(6)
    texts = [None, "", "ka", *(" ".join(itertools.chain.from_iterable((w, w + "x") for w in rng.choices(WORDS, k=20))) for _ in range(80)), "rare pair seen", "rare pair seen"]
    learned = [i % 7 != 2 for i in range(len(texts) - 1)] + [False]
    expected, chance, words = naive_scores(texts, learned)
    rows = language_model.score(documents(texts), F.col("doc_id").isin([i for i, x in enumerate(learned) if x])).orderBy("doc_id").collect()
    assert [r.score for r in rows] == pytest.approx(expected)
    assert rows[-1].score == rows[-2].score and rows[-1].score > rows[-1].base_score and sum(r.score - r.base_score for r in rows) > 0
    for context in (("kan", "kanx"), ("kanx", "los"), ("rare", "pair"), ("new", "words")):
        assert sum(chance((*context, w)) for w in [*words, "unknown"]) == pytest.approx(1)


def test_language_model_of_no_rows(documents):
    assert language_model.score(documents([]), F.lit(True)).count() == 0
    row = language_model.score(documents(["a b"]), F.lit(None)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)


def test_classifiers_on_held_out_rows():
    rng = random.Random(7)
    insult = lambda text: " ".join(w if i % 12 else "gruntwort" + rng.choice("abcdef") for i, w in enumerate(text.split()))
    rows = [(insult(t) if i % 3 == 0 else t, int(i % 3 == 0)) for i, t in enumerate(prose(rng, 80) for _ in range(600))]
    model = toxicity.train(rows[:400])
    right = (toxicity.scores([t for t, _ in rows[400:]], model) >= 0.5) == np.array([x for _, x in rows[400:]])
    assert right.mean() > 0.9
    texts = [prose(rng, 50) if i % 2 else " | ".join(prose(rng, 40).split()) for i in range(300)]
    features, labels = quality.statistics(pa.array(texts)), np.arange(300) % 2
    forest = quality.train(features[:200], labels[:200].astype(float))
    assert ((forest.probability(features[200:]) >= 0.5) == labels[200:]).mean() > 0.95


def test_classifiers_without_labels_or_texts(documents):
    model = toxicity.train([("ka lo", 0)])
    rows = toxicity.score(documents([None, "", "ka"]), model).collect()
    assert {r.id for r in rows} == {None} and all(0 <= r.score < 0.5 for r in rows)
    forest = quality.train(np.zeros((0, len(quality.STATISTICS))), np.zeros(0))
    assert [r.score for r in quality.score(documents([None, ""]), forest).collect()] == [0.5, 0.5]
