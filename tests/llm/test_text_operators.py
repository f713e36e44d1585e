"""Quality rules, repeated passages and similar documents against plain versions."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from quarry.llm import jaccard, quality, repeats
from quarry.llm.links import in_cells
from tests.llm.samples import documents, texts, words


def test_quality_counts(spark):
    rows = texts()
    got = {r.doc_id: r for r in quality.judge(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        w = words(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) for k in range(3) if seen[tuple(w[i:i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert got[i].n_words == len(w)
        assert got[i].word_chars == sum(len(x.decode()) for x in w)
        assert got[i].n_repeat_words == len(inside)
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
        assert not (got[i].base_failed and got[i].kept)


def test_quality_of_no_documents(spark):
    assert quality.judge(documents(spark, [])).collect() == []


def test_prose_is_kept_and_symbol_noise_is_not(spark):
    prose = " ".join(f"the{'' if i % 3 else ' of and'} word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150))
    noise = " ".join(f"%%{i}$$ ##{i * 7}&&" for i in range(150))
    got = {r.doc_id: r.kept for r in quality.judge(documents(spark, [prose] * 20 + [noise])).collect()}
    assert got[0] and not got[20]


def sentences(rnd, letters, n):
    """Made-up prose of one language: a few short words make up a third of it."""
    common = [a + b for a in letters[:4] for b in letters[4:8]][:10]
    return " ".join(rnd.choice(common) if rnd.random() < 0.35 else "".join(rnd.choices(letters, k=rnd.randint(4, 9)))
                    for _ in range(n))


def shannon(p, q):
    """Jensen-Shannon distance of two histograms, written plainly."""
    p, q = [{k: v / sum(h.values()) for k, v in h.items() if v} for h in (p, q)]
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
    return math.sqrt(max(0, sum(v * math.log2(v / middle[k]) for h in (p, q) for k, v in h.items()) / 2))


def test_word_distances_and_languages_learned_from_the_corpus(spark):
    rnd = random.Random(3)
    alphabets = {"aa": "etaoinshr", "bb": "житеракон", "cc": "αβγδεζηθι"}
    rows = [(i, sentences(rnd, alphabets[lang], 150), lang) for i, lang in enumerate([*alphabets] * 12)]
    # Random letters without any of the frequent words.
    rows.append((99, " ".join("".join(rnd.choices("qwxz", k=6)) for _ in range(150)), None))
    rows += [rows[0], (100, None, "aa"), (101, "", None)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(rows)
    top = set()
    for lang in alphabets:
        seen = Counter(w for _, t, x in rows if x == lang for w in (t or "").split())
        top |= set(sorted(seen, key=lambda w: (-seen[w], w))[:quality.COMMON_WORDS])
    found = {lang: Counter(w for _, t, x in rows if x == lang for w in (t or "").split() if w in top)
             for lang in alphabets}
    texts_of = {i: t for i, t, _ in rows}
    for r in got:
        own = Counter(w for w in (texts_of[r.doc_id] or "").split() if w in top)
        if r.n_words < quality.MIN_HISTOGRAM_WORDS:
            assert r.word_distance is None and not r.kept
        else:
            expected = min(shannon(own, f) for f in found.values()) if own else 1.0
            assert r.word_distance == pytest.approx(expected, abs=1e-6)
            assert r.kept == (r.doc_id != 99)


def test_repeated_windows_of_a_long_text_are_all_counted(spark):
    # Enough windows that many share the upper bits of their hashes.
    half = [f"w{i}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join([*half, "end", *half]))], "id long, text string")
    got = docs.select(quality.repeated_words(quality.word_array(docs["text"])).alias("n")).first().n
    assert got == 600_000


@pytest.mark.parametrize("everywhere", [False, True])
def test_repeated_rows_and_ids(spark, monkeypatch, everywhere):
    if everywhere:
        # Every repeated window counts as common and is compared in many parts.
        monkeypatch.setattr(repeats, "COMMON_IN", 1)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(5, "a " + passage), (5, "a " + passage), (6, "b b " + passage), (6, "other text"), (7, None), (None, passage)]
    rows += [(i, f"x{i} {passage} y{i}") for i in range(10, 60)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    removed = Counter((r.doc_id, r.n_removed) for r in got)
    assert removed == Counter([(5, 0), (5, 0), (6, 30), (6, 0), (7, 0), (None, 0), *[(i, 30) for i in range(10, 60)]])


@pytest.mark.parametrize("seed, common_in", [(1, 10), (2, 10), (2, 1)])
def test_repeated_passages(spark, monkeypatch, seed, common_in):
    monkeypatch.setattr(repeats, "COMMON_IN", common_in)
    rows = texts(seed)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, rows), carry=("lang", "source")).collect()}
    assert len(got) == len(rows)
    seen = set()
    for i, text in enumerate(rows):
        w = words(text)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text.encode().split() == [x for k, x in enumerate(w) if k not in gone]
        if not gone:
            assert got[i].kept_text == (text or "")


def test_three_levels_find_the_same(spark):
    docs = documents(spark, texts(3))
    two, three = [{r.doc_id: sorted(set(r.starts)) for r in repeats.repeated_starts(docs, 40, n).collect()}
                  for n in (20, 10)]
    assert two == three and two


def test_no_documents_have_no_repeats(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_similar_documents(spark):
    rows = texts(4, 90)
    got = {r.doc_id: r for r in jaccard.join_similar(documents(spark, rows)).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in map(words, rows)]
    links = defaultdict(set)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    for i in range(len(rows)):
        reached, front = {i}, [i]
        while front:
            front = [b for a in front for b in links[a] if b not in reached and not reached.add(b)]
        assert (got[i].n_links, got[i].class_id) == (len(links[i]), min(reached)), i


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 7)
    base = [f"w{i}" for i in range(300)]
    rows = [" ".join(base[:k] + ["x"] + base[k + 1:]) for k in range(40)]
    got = jaccard.join_similar(documents(spark, rows)).collect()
    assert {(r.n_links, r.class_id) for r in got} == {(39, 0)}


def test_a_chain_of_candidates_is_compared_band_by_band(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 20)
    compared = []

    def counted(members, key, blocks):
        # Pairs that meet if the members of each place meet each other.
        sizes = members.groupBy("component", "band").count().collect()
        compared.append(sum(r["count"] ** 2 for r in sizes))
        return in_cells(members, key, blocks)

    monkeypatch.setattr(jaccard, "in_cells", counted)
    # Each text moves on by 20 of 300 words: only neighbours are 0.8 alike.
    rows = [" ".join(f"w{k}" for k in range(20 * i, 20 * i + 300)) for i in range(400)]
    got = {r.doc_id: r for r in jaccard.join_similar(documents(spark, rows)).collect()}
    assert compared[0] < 400 ** 2 / 4
    assert {r.class_id for r in got.values()} == {0}
    assert [got[i].n_links for i in range(400)] == [1, *[2] * 398, 1]


def test_repeated_rows_are_copies_and_texts_under_one_id_are_compared_apart(spark):
    base = [f"w{i}" for i in range(100)]
    near, far = " ".join([*base, "x"]), " ".join(f"f{i}" for i in range(100))
    rows = [(5, " ".join(base)), (5, " ".join(base)), (5, far), (6, near), (7, far + " y"), (8, None), (8, None)]
    got = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got) == Counter(
        [(5, 5, 3), (5, 5, 3), (5, 5, 2), (6, 5, 2), (7, 5, 1), (8, 8, 0), (8, 8, 0)])


def test_no_documents_are_similar(spark):
    assert jaccard.join_similar(documents(spark, [])).collect() == []


def test_word_hash_is_stable():
    import pyarrow as pa

    from quarry.llm.words import hashed_words
    h, first = hashed_words(pa.array(["a bc", None, "bc\ta"]))
    assert first.tolist() == [0, 2, 2, 4] and h[0] == h[3] and h[1] == h[2] != h[0]
    assert hashlib.md5(h.tobytes()).hexdigest() == hashlib.md5(hashed_words(pa.array(["a bc bc a"]))[0].tobytes()).hexdigest()
