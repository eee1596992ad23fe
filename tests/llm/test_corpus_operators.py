"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import suffix_dedup, vector_search
from ledgerlens.llm.decontamination import find_benchmark_words, remove_contaminated
from ledgerlens.llm.jaccard_join import group_alike, keep_one_of_alike
from ledgerlens.llm.mixing import mix_sources, take_mix
from ledgerlens.llm.pseudonyms import replace_personal
from ledgerlens.llm.quality_rules import score_quality
from ledgerlens.llm.token_counts import PrefixCounter, count_tokens
from ledgerlens.llm.token_files import WordEncoder, read_token_files, token_file_index, write_token_files
from ledgerlens.llm.url_filter import ALLOW, BLOCK, HostRule, judge_urls
from ledgerlens.llm.vector_search import nearest_vectors

WORDS = [a + b + c for a in "bdfglm" for b in "aeiou" for c in ("n", "rs", "t", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[zlib.crc32(f"{seed}-{i}".encode()) % len(WORDS)] for i in range(n))


LONG = prose(1, 400)
TEXTS = [
    LONG, LONG, LONG.upper(), LONG.replace(" ", "  ", 3), LONG + " one more", prose(2, 300) + " " + LONG[:900] + prose(3, 80),
    None, "", "   \n", "short", "short", "a" * 900, "é" * 300 + " ü", prose(4, 3000), " ".join(["again"] * 600),
    "tab\tand\r\nbreak  <|endoftext|> \x00 end ", "▁ under ▁▁ bars", LONG[:150],
]
COLUMNS = "doc_id long, text string, source string, key string, id int, size int, component string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated row, null and repeated ids, and columns named like those that operators use."""
    rows = [(i, t, "ba"[i % 2] if i % 5 else None, "k", 1, 2, "c", 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, LONG, "a", None, None, None, None, None), (3, "other", "b", *[None] * 5)], COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.mark.parametrize("bucket_rows", [50_000, 40])
def test_repeats_are_removed_byte_for_byte(docs, no_docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", bucket_rows)
    raws = [(i, t.encode()) for i, t in texts_of(docs)]
    width = suffix_dedup.WIDTH
    seen = Counter(b[i:i + width] for _, b in raws for i in range(len(b) - width + 1))
    expected = Counter()
    for i, b in raws:
        gone = {j for s in range(len(b) - width + 1) if seen[b[s:s + width]] > 1 for j in range(s, s + width)}
        expected[i, len(b), len(gone), bytes(x for j, x in enumerate(b) if j not in gone)] += 1
    got = suffix_dedup.remove_repeats(docs).collect()
    assert Counter((r["id"], r["n_bytes"], sum(s["stop"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in got) == expected
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_urls_follow_the_longest_rule_then_the_vocabulary(spark):
    rules = [HostRule(ALLOW, "com"), HostRule(BLOCK, "bad.com", "/x/"), HostRule(ALLOW, "www.bad.com", "/x/")]
    cases = {
        "http://A.BAD.com/x/1": ("a.bad.com", "/x/1", "bad.com/x/", BLOCK),
        "http://www.bad.com/x/?q": ("www.bad.com", "/x/", "www.bad.com/x/", ALLOW),
        "http://notbad.com/x/": ("notbad.com", "/x/", "com/", ALLOW),
        "http://bad.com": ("bad.com", "", None, ALLOW),
        "ftp://casino.org/#x": ("casino.org", "/", None, BLOCK),
        "http://casinos-royal.org/": ("casinos-royal.org", "/", None, ALLOW),
        "http://free.org/pills": ("free.org", "/pills", None, BLOCK),
        "no address": ("", "", None, ALLOW), "": ("", "", None, ALLOW), None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == cases


def test_vectors_near_each_other_are_found(spark):
    rows = [(i, [math.sin((i + 1) * (j + 1)) for j in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[20][1]) for i in range(60)]  # equal vectors
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    own, hits = dict(rows), 0
    for q in (i for i in own if i % 20 == 0):
        near = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in rows if i != q)[:20]
        hits += len({i for _, i in near} & set(got[q].values()))
    assert sorted(got) == [i for i in sorted(own) if i % 20 == 0]
    assert hits >= 0.95 * 20 * len(got)
    near = sorted((-sum(a * b for a, b in zip(own[20], v)), i) for i, v in rows if i != 20)[:20]
    assert [got[20][k] for k in range(1, 21)] == [i for _, i in near]
    assert nearest_vectors(table.where("vec_id < 0"), F.lit(True)).count() == 0


def recall_of_nearest(spark, vectors: np.ndarray) -> float:
    """The share of the true 20 nearest of every twentieth vector that the search finds."""
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    asked = np.arange(0, len(vectors), 20)
    near = vectors[asked].astype(np.float64) @ vectors.T.astype(np.float64)
    near[np.arange(len(asked)), asked] = -np.inf
    true = {(int(q), int(i)) for q, best in zip(asked, np.argsort(-near, axis=1)[:, :20]) for i in best}
    got = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()}
    return len(true & got) / len(true)


def test_vectors_in_separate_groups_are_found_from_few_entry_points(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ENTRY_POINTS", 2)
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.standard_normal((60, 16)), 50, axis=0)
    vectors = centres / np.linalg.norm(centres, axis=1, keepdims=True) + 0.01 * rng.standard_normal(centres.shape)
    assert recall_of_nearest(spark, vectors.astype(np.float32)) >= 0.95


def test_nearest_of_a_close_group_are_told_apart(spark):
    rng = np.random.default_rng(2)
    vectors = np.full((1000, 64), 0.125) + 0.01 * rng.standard_normal((1000, 64))
    assert recall_of_nearest(spark, vectors.astype(np.float32)) >= 0.95


def test_one_long_vector_leaves_the_others_in_order(spark):
    vectors = np.random.default_rng(3).standard_normal((1000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 1000
    assert recall_of_nearest(spark, vectors.astype(np.float32)) >= 0.95


def test_nearest_are_found_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 150)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 10)
    rng = np.random.default_rng(4)
    # Half of the vectors lie close together and fill more than one cell's share.
    vectors = np.vstack([rng.standard_normal((600, 16)), np.full((600, 16), 0.5) + 0.01 * rng.standard_normal((600, 16))])
    assert recall_of_nearest(spark, vectors.astype(np.float32)) >= 0.95


def test_quality_rules_tell_held_out_junk(spark, docs):
    junk = [" ".join(f"{w}### $$%" for w in prose(i, 60).split()) for i in range(120)]
    rows = [(i, prose(i, 60) + ".") for i in range(120)] + [(200 + i, t) for i, t in enumerate(junk)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    scored = score_quality(table, labels).where("held_out")
    assert scored.count() > 20 and scored.where("(score >= 0.7) != (doc_id < 200)").count() == 0
    assert score_quality(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_benchmark_words_match_a_plain_scan(spark, docs, no_docs):
    items = {1: LONG[:500], 2: "Short", 3: "", 4: None, 5: "one, MORE", 6: prose(2, 40)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {(tuple(w[i:i + 13]), k) for k, t in items.items() if (w := words(t)) for i in range(max(1, len(w) - 12))}
    expected = Counter()
    for i, text in texts_of(docs):
        own, hits, found = words(text), set(), set()
        for window, k in windows:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hits |= set(range(at, at + len(window)))
                    found.add(k)
        expected[i, len(own), len(hits), tuple(sorted(found))] += 1
    got = find_benchmark_words(docs, benchmark).collect()
    assert Counter((r["id"], r["n_words"], len(r["hits"]), tuple(sorted(r["items"]))) for r in got) == expected
    assert find_benchmark_words(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert find_benchmark_words(no_docs, benchmark).count() == 0
    clean = remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()


def test_pseudonyms_keep_form_and_links(spark):
    # Personal data made up for the test.
    texts = [
        "card 4111 1111 1111 1111, mail ann.lee@mail.example.com on 1999-12-31", "again 4111111111111111 and 1999-12-31",
        "call +1 (017) 555-7713 or 10.0.0.255", "version 2.0. of 1999-02-31", None, "",
    ]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = {r["doc_id"]: r for r in replace_personal(table, "secret").collect()}
    assert [rows[i]["n_replaced"] for i in range(6)] == [3, 2, 2, 1, 0, 0]
    card, mail, day = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), mail (\S+@\S+) on (\d{4}-\d\d-\d\d)", rows[0]["text"]).groups()
    digits = [int(c) for c in card.replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert rows[1]["text"] == f"again {card.replace(' ', '')} and {day}"
    assert "ann" not in mail and card != "4111 1111 1111 1111" and day != "1999-12-31"
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \d+\.\d+\.\d+\.\d+", rows[2]["text"])
    assert rows[3]["text"] == texts[3] and rows[4]["text"] is None and rows[5]["text"] == ""
    cards = spark.range(500).select(F.concat(F.lit("x "), F.lpad(F.col("id").cast("string"), 13, "0")).alias("text"))
    assert replace_personal(cards, "secret").select("text").distinct().count() == 500


def test_phones_end_before_the_next_number_and_dates_have_many_forms(spark):
    # Personal data made up for the test.
    phones = ["+1 (826) 555-4081 190.137.223.204", "+1 (826) 555-4081", "(826) 555-4081 12 times", "826-555-4081", "+18265554081"]
    days = ["1999-12-31", "31/12/1999", "12/31/1999", "31.12.1999"]
    more = ["+44 20 7946 0958 1999-12-31", "020 7946 0958", "(11) 98765-4321", "+372 5123 4567 190.137.223.204",
            "+55 11 3456-7890 5 times"]
    table = spark.createDataFrame(list(enumerate(phones + days + more)), "doc_id int, text string")
    rows = [r for r in replace_personal(table, "secret").orderBy("doc_id").collect()]
    new = [r["text"] for r in rows]
    assert [r["n_replaced"] for r in rows] == [2, 1, 1, 1, 1, 1, 1, 1, 1, 2, 1, 1, 2, 1]
    assert "137.223.204" not in new[0] + new[12] and new[0].startswith(new[1] + " ") and new[2].endswith(" 12 times")
    assert new[13].endswith(" 5 times")
    digits = [re.sub(r"\D", "", t)[-10:] for t in (new[1], new[2].removesuffix(" 12 times"), new[3], new[4])]
    assert len(set(digits)) == 1 and digits[0] != "8265554081"
    year, month, day = new[5].split("-")
    assert new[6:9] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}", f"{day}.{month}.{year}"]


def test_token_counts_are_those_of_the_library(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    got = count_tokens(docs, "doc_id", "text", 100).collect()
    expected = Counter((i, len(t.encode()), len(encoder.encode(t))) for i, t in texts_of(docs))
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == expected
    with open(path, "rb") as f:
        counter = PrefixCounter(f.read())
    for text in ("two  words and\nmore ", " ▁x", "", *(t[:120] for t in TEXTS if t)):
        counts = [len(encoder.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == counts
        for budget in (0, 1, 5, 17):
            assert counter.count_and_fit(text, budget) == (counts[-1], max(i for i, n in enumerate(counts) if n <= budget))
    assert count_tokens(no_docs, "doc_id", "text", 100).count() == 0


def test_the_mix_meets_its_targets(docs, no_docs):
    mixed = mix_sources(docs).collect()
    again = Counter(map(str, mix_sources(docs.repartition(5)).collect()))
    assert Counter(map(str, mixed)) == again and len(mixed) == docs.count()
    by_source = {}
    for r in mixed:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in mixed)
    sizes = {s: sum(r["size"] for r in rows) for s, rows in by_source.items()}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (1, 2, 3)))
    targets, full = {}, set()
    while True:  # share again until no source is above its cap
        rest = total - sum(3 * sizes[s] for s in full)
        targets = {s: 3 * sizes[s] if s in full else rest * w / sum(weights[o] for o in weights if o not in full) for s, w in weights.items()}
        above = {s for s in weights if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s, rows in by_source.items():
        assert math.isclose(rows[0]["target"], targets[s]) and abs(sum(r["taken"] for r in rows) - targets[s]) <= 1
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert {r["key"] for r in taken.collect()} <= {"k", None}
    words = Counter()
    for r in taken.collect():
        words[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert all(abs(words[s] - targets[s]) <= 1 for s in targets)
    assert mix_sources(no_docs).count() == 0


def test_alike_texts_share_a_component(docs, no_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(i, shingles(t)) for i, t in texts_of(docs)]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(rows[a][1] & rows[b][1])
        if both and 100 * both >= 75 * len(rows[a][1] | rows[b][1]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g] if s else i) for (i, s), g in zip(rows, group))
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in group_alike(docs).collect()) == expected
    kept = keep_one_of_alike(docs)
    assert kept.columns == docs.columns and kept.count() == len({g for g, (_, s) in zip(group, rows) if s}) + sum(not s for _, s in rows)
    assert group_alike(no_docs).count() == 0


def test_groups_meet_beside_a_shared_passage(spark):
    """One passage fills three quarters of many texts; a few of them are also alike, some only through a third one."""
    passage = prose(90, 300)
    texts = [f"{passage} {prose(100 + i, 100)}" for i in range(40)]
    texts += [f"{passage} {prose(100, 70 + 5 * k)} {prose(200 + k, 30 - 5 * k)}" for k in range(6)]
    texts += [" ".join(prose(300, 500).split()[40 * k:40 * k + 300]) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 1 < len(set(group)) < len(group)
    assert {r["id"]: r["component_id"] for r in group_alike(docs).collect()} == dict(enumerate(group))


def test_word_encoder_equals_the_library():
    """Random letters of many scripts, with marks and spaces between them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    ours, library = WordEncoder(definition), Tokenizer.from_str(definition.decode())
    random = np.random.default_rng(5)
    letters = [chr(c) for a, b in ((97, 123), (65, 91), (0xC0, 0x250), (0x370, 0x400), (0x5D0, 0x5EB), (0xFB1D, 0xFB4F), (0x300, 0x310), (0x1E00, 0x1F00))
               for c in range(a, b)]
    marks = list(".,!| \n'-") + [". ", ", "]
    texts = ["BİRİNCİ. é, é, x|", *("".join(random.choice(letters) if random.random() < 0.7 else random.choice(marks) for _ in range(60)) for _ in range(3000))]
    for text in texts:
        assert ours.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_latin_words_skip_the_steps_before_the_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition.decode())
    text = "Ação, naïve!! ÉTÉ$$$ straße%%. plain Words"
    ours, whole = WordEncoder(definition), []

    class Watched:
        def encode(self, word, **options):
            whole.append(word)
            return library.encode(word, **options)

    ours._encoder = Watched()
    assert ours.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sorted(whole) == ["!!", "$$$", "%%.", ","]

    # A tokenizer with a token of its own that looks like a word keeps the long way.
    library.add_tokens(["plain"])
    own = WordEncoder(library.to_str().encode())
    assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_give_back_the_ids(spark, docs, no_docs, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(docs, path, "doc_id", "text", 1)
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter((i, (*encoder.encode(t, add_special_tokens=False).ids, 1)) for i, t in texts_of(docs))
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in read_token_files(spark, path).collect()) == expected
    index = sorted(token_file_index(spark, path, "doc_id").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in index] == sorted(r["doc_id"] or -1 for r in index)
    assert [r["start"] for r in index] == [sum(r["n_tokens"] for r in index[:k]) for k in range(len(index))]
    sums = Counter((i, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))) for i, ids in expected.elements())
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in index) == sums
    write_token_files(no_docs, path + "-none", "doc_id", "text", 1)
    assert token_file_index(spark, path + "-none", "doc_id").count() == 0
