"""Classifiers by held-out accuracy; mixing, packing, chats, URLs and vectors by round trip or plain versions."""

import gc
import json
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import chat, language, mixing, neighbours, packing, toxicity, urls
from tests.llm.samples import documents, texts, words


def test_language_of_held_out_texts(spark):
    rnd = random.Random(5)
    letters = {"aa": "abcde", "bb": "efghij"}
    rows = [(i, " ".join("".join(rnd.choice(letters[x]) for _ in range(5)) for _ in range(20)), x)
            for i in range(200) for x in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 100"))
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(got[i].lang_pred == x and 0 <= got[i].score <= 1 for i, _, x in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    unlearned = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, unlearned).collect()} == {"und"}


def test_identity_terms_lose_their_weight(spark):
    # Made-up texts: "grumbler" stands for an insult, and toxic texts often name one group.
    rnd = random.Random(6)
    filler = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        group = "muslims" if rnd.random() < (0.8 if toxic else 0.1) else "tables"
        insult = ["grumbler"] if toxic and rnd.random() < 0.9 else []
        rows.append((i, " ".join([*rnd.sample(filler, 15), group, *insult]), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(1, "muslims wordaa"), (2, "tables grumbler"), (3, None), (4, "wordaa")],
                                  "doc_id long, text string")

    def scores(fairness):
        model = toxicity.fit(labelled, fairness=fairness)
        return {r.doc_id: r.score for r in toxicity.score(probe, model).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert fair[1] < plain[1] and fair[2] > 0.5 > fair[4]
    assert 0 <= fair[3] <= 1
    empty = toxicity.fit(labelled.limit(0))
    assert {(r.score, r.predicted) for r in toxicity.score(probe, empty).collect()} == {(0.0, 0)}
    assert toxicity.accepted(probe, empty).count() == 4


def test_mix_meets_its_targets(spark):
    rows = texts(7)
    got = mixing.taken_words(mixing.mix(documents(spark, rows), block=16)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    by_source = {}
    for r in got:
        assert r.size == len(words(rows[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        source = None if r.doc_id % 7 == 0 else f"s{r.doc_id % 3}"
        size, taken, _, _ = by_source.get(source, (0, 0, 0, 0))
        by_source[source] = (size + r.size, taken + r.taken, r.source_size, r.target)
    for size, taken, source_size, target in by_source.values():
        assert size == source_size and abs(taken - target) <= 1
    again = mixing.taken_words(mixing.mix(documents(spark, rows).repartition(5), block=16))
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in got}


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Each source's target, filling up one source after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out = sum(sizes.values()), {}
    for s in sorted(order, key=lambda s: sizes[s] / weight[s]):
        share = left * weight[s] / sum(weight[t] for t in order if t not in out)
        out[s] = min(share, most * sizes[s])
        left -= out[s]
    return out


def test_targets_share_what_full_sources_leave(spark):
    def found(sizes):
        rows = mixing.targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()
        return {r.source: r.target for r in rows}

    assert found({"b": 1, "a": 99, None: 0}) == {"a": 97.0, "b": 3.0, None: 0.0}
    assert found({}) == {}
    rnd = random.Random(9)
    many = {f"site{i}": int(rnd.paretovariate(0.6)) for i in range(3_000)} | {None: 50, "": 7, "\U0001f600": 9, "\uffee": 9}
    assert found(many) == pytest.approx(plain_targets(many))


def test_mix_of_many_sources(spark, monkeypatch):
    # Sources are added up in many runs.
    monkeypatch.setattr(mixing, "RUN", 64)
    rnd = random.Random(8)
    rows = [(i, "w " * rnd.randint(0, 60), f"site{int(rnd.paretovariate(0.5)) % 500}") for i in range(3_000)]
    got = mixing.taken_words(mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block=16))
    source = {i: s for i, _, s in rows}
    taken, about = {}, {}
    for r in got.collect():
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        about[source[r.doc_id]] = r.target
    assert len(taken) > 200 and all(abs(taken[s] - about[s]) <= 1 for s in taken)


def test_mix_of_no_documents(spark):
    assert mixing.mix(documents(spark, [])).collect() == []


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    path = packing.vocabulary()
    rows = [*texts(8), "Mixed-CASE, 12 o'clock!\u00a0It's <|endoftext|> fine\x1fé e\u0301"]
    got = packing.pack(documents(spark, rows), path).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = got[got.doc_id == i]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 2048


def test_chats_read_back(spark):
    # Made-up turns with control strings, backslashes and line breaks.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "a\\<|b", "<\\|x", "<\\n|", "\\", None, "", "é\n"]
    rows = [(c, t, ["user", "assistant", "assistant", "a\nb", None][(c + t) % 5], said[(c * 3 + t) % 8])
            for c in range(8) for t in range(7)] + [(0, 1, "user", "x"), (0, 1, "user", "x"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns)
    got = {r.conv_id: r for r in chats.select(
        "conv_id", "formatted", "segments", chat.read_turns(chats["formatted"]).alias("turns")).collect()}
    for c in {r[0] for r in rows}:
        own = sorted((t if t is not None else -1, role or "", text or "") for k, t, role, text in rows if k == c)
        assert [(t.role, t.text) for t in got[c].turns] == [x[1:] for x in own]
        assert "".join(s.text for s in got[c].segments) == got[c].formatted
        assert sum(s.loss for s in got[c].segments) == sum(x[1] == "assistant" for x in own)
    assert chat.chat_digest(chat.format_chats(turns.limit(0))).collect() == []


def test_url_rules_and_mined_combinations(spark):
    cases = {
        "http://A.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://b.net#top": ("b.net", "", None, "allow"), "https://b.net/": ("b.net", "/", "net/", "block"),
        "x://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://c.org/fr/2": ("c.org", "/fr/2", "org/fr/", "allow"), "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://free.shop.info/win/77": ("free.shop.info", "/win/77", None, "block"),
        "http://free.shop.info/page": ("free.shop.info", "/page", None, "allow"),
    }
    labelled = [f"http://free.s{i}.info/{'win' if i % 2 else 'page'}/{i}" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate([*labelled, *cases])), "page_id long, url string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(100)] + [(100, None)], "page_id long, bad boolean")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, labels).collect()}
    assert [got[100 + k] for k in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(pages.limit(0), labels).collect() == []


@pytest.mark.parametrize("block", [1_024, 40])
def test_vector_links(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(9)
    base = rng.normal(size=(30, 16))
    rows = [(base[i % 30] + 0.07 * rng.normal(size=16) * (i % 4)).tolist() for i in range(300)]
    rows += [rows[5], [3 * x for x in rows[5]], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in neighbours.link_vectors(vectors).collect()}
    assert len(got) == len(rows)
    x = np.array(rows[:302])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(302)])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(302, 307))
    assert neighbours.link_vectors(vectors.limit(0)).collect() == []


def links_of(rows):
    x = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    return ((x @ x.T >= 0.95).sum(axis=1) - 1).tolist()


def test_links_within_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 16)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 128)
    rng = np.random.default_rng(10)
    rows = rng.normal(size=(1_200, 64))
    rows[::3] = rows[0] + 0.15 * rng.normal(size=(400, 64))
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in neighbours.link_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(1_200)] == links_of(rows)
    assert {r.recall for r in got.values()} == {1.0}


def test_a_recall_below_the_target_ends_in_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 16)
    monkeypatch.setattr(neighbours, "audit_recall", lambda *_: 0.5)
    # Links lead from each vector to the next on a wide arc, so that no shard holds them all.
    angle = np.linspace(0, 3, 200)
    rows = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in neighbours.link_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(200)] == links_of(rows)


def test_the_audit_covers_rare_groups(spark):
    # Vectors 0 to 3 are near copies, the other 2,000 have no links; half of the group's links are missing.
    rows = np.random.default_rng(11).normal(size=(2_004, 16))
    rows[:4] = rows[0] + 0.01 * rows[:4]
    vectors = spark.createDataFrame([(i, 1, v) for i, v in enumerate(rows.tolist())],
                                    "vec_id long, copies long, v array<double>")
    links = spark.createDataFrame([(0, 0, 2), (1, 0, 1), (2, 0, 1), (3, 0, 2)], "vec_id long, root long, links long")
    assert neighbours.audit_recall(vectors, links, 0.95, 8) == 0.5
    assert neighbours.audit_recall(vectors.where("vec_id > 3"), links.limit(0), 0.95, 8) is None


def test_ids_of_words_equal_those_of_whole_texts():
    # Made-up texts: contractions, marks at either end, special tokens, letters that change in lower case.
    texts = ["it's don't 'S a.b,c... x'' don't'", "İ*** ΣΑΣ. é!!! <|endoftext|>. a<|endoftext|>b c d\x1ce…!", "",
             "l'été— où?! 'tis '' Иван, ёж.", "ﬁne. é. ŉ! ǆ ǅ; ĿL·l.  x", "_a_ a_ `x` ^ 12a. a12! ª º.", "x<| |> '"]
    tokens = packing.word_tokens(packing.vocabulary())
    for text, ids in zip(texts, tokens.ids(texts)):
        assert ids.tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_forms_of_a_word_are_encoded_once():
    tokens = packing.word_tokens(packing.vocabulary())
    text = "Évènement évènement, ÉVÈNEMENT. évènement!"
    assert tokens.ids([text])[0].tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(tokens.known) == {"", "évènement", ",", ".", "!"}


def test_ids_keep_case_where_the_vocabulary_does(tmp_path):
    with open(packing.vocabulary()) as file:
        definition = json.load(file)
    definition["normalizer"]["normalizers"].remove({"type": "Lowercase"})
    (tmp_path / "cased.json").write_text(json.dumps(definition))
    tokens = packing.word_tokens(str(tmp_path / "cased.json"))
    texts = ["Word word, WORD. word!", "", "it's Él"]
    for text, ids in zip(texts, tokens.ids(texts)):
        assert ids.tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_takes_no_longer_with_many_known_words():
    def seconds(tokens):
        times = []
        for i in range(20):
            start = time.perf_counter()
            tokens.ids([f"few words {i}"])
            times.append(time.perf_counter() - start)
        return min(times)

    few, many = (packing.WordTokens(packing.vocabulary()) for _ in range(2))
    # Made-up words, as remembered from earlier texts.
    many.known.update({b"known%d" % i: b"" for i in range(500_000)})
    assert seconds(many) < 10 * seconds(few)


def test_word_memory_goes_with_its_task(spark):
    def remembered(batches):
        gc.collect()
        held = sum(len(x.known) for x in gc.get_objects() if type(x).__name__ == "WordTokens")
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": pa.array([held] * len(batch), pa.int64())})

    docs = documents(spark, texts(9)).repartition(8)
    assert packing.pack(docs, packing.vocabulary()).count() > 0
    # The same workers serve later jobs.
    assert {r.held for r in docs.mapInArrow(remembered, "held bigint").collect()} == {0}


def test_samples_of_any_size():
    for n in (10, 20_000, 10**6, 10**11, 10**15):
        share = (language.hash_limit(20_000, n) + 2**63) / 2**64
        assert 0 < share and abs(share - min(1, 20_000 / n)) < 1e-6 * share + 2**-63


def test_rare_languages_are_learned(spark):
    # Made-up documents: one in five hundred is in a language of its own letters.
    rows = [(i, "привет мир" if i % 500 == 0 else "hello world again", "ru" if i % 500 == 0 else "en") for i in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs, most=40)
    assert model.languages == ["en", "ru"]
    assert {r.lang_pred for r in language.predict(docs.where("doc_id % 500 = 0"), model).collect()} == {"ru"}
