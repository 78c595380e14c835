"""Each corpus operator against a plain version of its rule, on small made-up rows."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logflow.llm import (bpe, decontaminate, html_text, line_dedup, near_dedup, quality, span_dedup, token_counts,
                         toxicity)
from logflow.llm.texts import WorkerCache

SCHEMA = "doc_id long, text string, id long, value string, pos int, h1 long, component string, path string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "za") for b in ("n", "rd", "st", "ll", "pe", "x")]


def prose(seed, count, per_line=12):
    """Made-up text: random words with a full stop and a line break now and then."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + ("." if i % 7 == 6 else "") for i in range(count)]
    return "\n".join(" ".join(words[i:i + per_line]) for i in range(0, count, per_line))


def table(spark, rows):
    """Documents with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(*row, 7, "x", 1, 2, None, "p") for row in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 80)), (4, prose(4, 80)), (5, prose(4, 80)),
       (None, prose(4, 80)), (6, "é" * 3000 + " " + prose(6, 3000)), (7, "a\u0085b c <|endoftext|> \x00 '"),
       (8, "# % & | <b> $$$")]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_the_library(spark, vocabularies):
    path = vocabularies[0]
    library = Tokenizer.from_file(path)
    texts = [t or "" for _, t in ODD] + ["ΟΔΟΣ don't 123 ǅ", "ab" * 700, "!!! ???<|startoftext|>x"]
    docs = table(spark, enumerate(texts))
    encoded = bpe.encode_texts(docs, path)
    expected = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.tokens for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in bpe.decode_tokens(encoded, path).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    raw = b"".join(i.to_bytes(4, "little") for i in expected[3])
    assert digests[3].ids_sha256 == hashlib.sha256(raw).hexdigest()
    assert digests[3].decoded_sha256 == hashlib.sha256(decoded[3].encode()).hexdigest()


def test_token_counts_equal_the_library(spark, vocabularies):
    library = Tokenizer.from_file(vocabularies[1])
    rows = token_counts.count_tokens(table(spark, ODD), vocabularies[1]).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_lines_shared_by_documents_stay_in_the_first(spark):
    rows = ODD + [(20, "Shared line here\nown line of twenty\nshort"), (21, "  SHARED line here\t\nshort\n\nlast"),
                  (22, "twice in one text\ntwice in one text")]
    holders = {}
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    result = line_dedup.drop_shared_lines(table(spark, rows), carry=("text", "pos"))
    assert sorted((tuple(r)[:4] for r in result.collect()), key=str) == sorted(expected, key=str)
    assert "Python" not in result._jdf.queryExecution().toString()


def plain_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        if i is not None and words:
            sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)}
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    return group


def test_near_duplicate_components_equal_all_pairs(spark):
    rows = ODD[:8] + [(100, "one two"), (101, "One  two"), (102, "one")]
    for group in range(4):
        words = prose(50 + group, 150).split()
        for copy in range(12):  # chains: each copy changes one more word than the last
            changed = list(words)
            for k in range(copy if group % 2 else copy % 4):
                changed[(k * 37 + group) % 150] = f"new{k if group < 2 else k * 100 + copy}"
            rows.append((1000 * (group + 1) - copy, " ".join(changed)))
    expected = plain_components(rows, 3, 85)
    result = near_dedup.near_duplicates(table(spark, rows), shingle_words=3, percent=85).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: r.component_id for r in result if r.doc_id is not None} == expected
    assert [r.n_shingles for r in result if r.doc_id == 3] == [0]


def test_every_bin_of_a_sketch_fills():
    one = near_dedup.shingle_sets(["word"], 3)[0]
    assert near_dedup.fill_bins(one).max() < 2**64 - 1


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = "Vorat el kim no. Pal mirdo tes ank lovi. Ruk tan sel bor min. Det oru fal mik zen. Hul gar pon tei."
    rows = [(i, prose(i, 90) + ".\n" + passage + "\n" + prose(70 + i, 60)) for i in (11, 12, 13)] + [(30, prose(30, 99))]
    cut = {r.doc_id: r for r in span_dedup.cut_repeated_passages(table(spark, rows)).collect()}
    assert sorted(cut) == [11, 12, 13, 30]
    assert all(cut[i].n_removed == 0 and cut[i].text == text for i, text in rows if i in (11, 30))
    for i in (12, 13):
        assert "Ruk tan sel" not in cut[i].text and prose(70 + i, 60)[-100:] in cut[i].text
    odd = span_dedup.cut_repeated_passages(table(spark, ODD)).collect()
    assert sorted((r.doc_id for r in odd), key=str) == sorted((i for i, _ in ODD), key=str)
    assert [r.doc_id for r in odd if r.n_removed] == [5]  # a copy of 4; rows repeated under one id are one document
    assert all("".join(span_dedup.sentences(t)) == (t or "") for _, t in ODD)


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    passage = prose(8, 18).replace(".", "") + ". Pal mirdo tes ank. Ruk tan sel bor."
    rows = [(i, prose(i, 40) + ".\n" + passage + "\n" + prose(70 + i, 40)) for i in (11, 12)] + [(13, passage)]
    cut = {r.doc_id: r.text for r in span_dedup.cut_repeated_passages(table(spark, rows)).collect()}
    assert "Ruk tan" not in cut[12] and cut[13] == ""


def test_passages_inside_long_sentences_are_found_at_any_offset(spark):
    passage = " ".join(f"{word}{i}" for i, word in enumerate(prose(8, 200).replace(".", "").split()))
    rows = [(1, passage), (2, "three more words " + passage), (3, " ".join(["same"] * 30)), (4, " ".join(["same"] * 30))]
    cut = {r.doc_id: r.text for r in span_dedup.cut_repeated_passages(table(spark, rows)).collect()}
    assert cut[2].startswith("three more words") and len(cut[2].split()) < 60 and cut[4] == ""


def test_repeated_passages_equal_comparing_all_runs(spark):
    """Across batches, tasks, repeats within a text and rows that share an id."""
    pick = random.Random(3)
    passages = [prose(i, 45) + "." for i in range(12)]
    rows = [(i // 2 if i < 12 else i, "\n".join(pick.choices(passages, k=3)) + "\n" + prose(100 + i, 50)) for i in range(60)]
    places = {}
    for doc_id, text in rows:
        pieces = span_dedup.sentences(text)
        for start, end in zip(*(ends.tolist() for ends in span_dedup.run_hashes(pieces)[:2])):
            run = tuple(" ".join(p.lower().split()) for p in pieces[start:end + 1] if p.strip())
            places.setdefault(run, set()).add((doc_id, start, end))
    gone = {(doc_id, i) for found in places.values() for doc_id, start, end in found
            if (doc_id, start) > min(found)[:2] for i in range(start, end + 1)}
    expected = [(doc_id, "".join(p for i, p in enumerate(span_dedup.sentences(text)) if (doc_id, i) not in gone))
                for doc_id, text in rows]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        cut = span_dedup.cut_repeated_passages(table(spark, rows).repartition(3))
        assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted(expected)
    finally:
        spark.conf.set(setting, before)
    # Texts go through Python twice: once to find their runs, once to be cut.
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_white_space_between_sentences_is_that_of_unicode():
    spaces = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and chr(c) not in "\x1c\x1d\x1e\x1f")
    assert span_dedup.sentences(f"One.{spaces}Two.\x1cThree") == [f"One.{spaces}", "Two.", "\x1cThree"]


def test_held_out_toxic_texts_are_found(spark):
    """Labels here are made up: "toxic" texts hold a few forms of two invented stems."""
    def text(i):
        words = prose(i, 60 + i % 90).split()
        if i % 4 == 0:
            for k in range(4):
                words.insert((i * 7 + k * 13) % 50, random.Random(i * 9 + k).choice(["grubzak", "grubzin", "fnordel", "fnordig"]))
        return " ".join(words)
    model = toxicity.fit([(text(i), int(i % 4 == 0)) for i in range(900)])
    scored = toxicity.score_toxicity(table(spark, [(i, text(i)) for i in range(1000, 1200)]), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 195
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.fit([("only one label", 1)] * 9) is None
    assert {r.score for r in toxicity.score_toxicity(table(spark, ODD), None).collect()} == {0.0}


def test_quality_learns_from_every_labelled_text(spark):
    docs = table(spark, [(i, prose(i % 50, 60) if i % 2 else "too short") for i in range(7000)])
    labels = spark.range(7000).selectExpr("id as doc_id", "int(id % 4 = 1) as quality")
    counts = {r.good: r.n for r in quality.labelled_profiles(docs, labels).groupBy("good").agg(
        F.sum("rows").alias("n")).collect()}
    assert counts == {True: 1750, False: 1750}
    more = quality.labelled_profiles(docs.where("doc_id % 2 = 1"), labels.selectExpr("doc_id", "1 as quality"))
    assert more.agg(F.sum("rows")).first()[0] == 3500


def test_quality_statistics_and_verdicts(spark):
    def covered(words):
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})
    for text in ("a b c a b c a", "x " * 9, "a b c d", "p q r s p q r t q r s", None):
        words = (text or "").split()
        assert quality.statistics(text)[4] == covered(words)
    assert quality.statistics("ab #c\n\nab #c\n \nü | x") == (7, 11, 3, 1, 0)
    junk = lambda i: " ".join(w + "#%$" for w in prose(i, 100).split())  # made-up symbol noise
    model = quality.fit([(prose(i, 100), 1) if i % 5 else (junk(i), 0) for i in range(400)])
    rows = [(i, prose(i, 120)) for i in range(500, 540)] + [(i, junk(i)) for i in range(600, 640)]
    kept = {r.doc_id for r in quality.judge_quality(table(spark, rows), model).collect() if r.kept}
    assert kept == set(range(500, 540))
    assert quality.judge_quality(table(spark, ODD), None).count() == len(ODD)


def test_texts_of_short_repeated_lines_are_dropped():
    lines = lambda i: prose(i, 100).replace(".", "").replace(" ", "\n")  # made-up text of one-word lines
    model = quality.fit([(prose(i, 100), 1) if i % 5 else (lines(i), 0) for i in range(400)])
    texts = [prose(i, 120) for i in range(500, 540)] + [lines(i) for i in range(600, 640)]
    *_, kept = quality._judge_columns(list(range(80)), texts, model)
    assert kept.tolist() == [True] * 40 + [False] * 40


def test_verbatim_and_reworded_benchmark_items_are_found(spark):
    items = [(n, prose(900 + n, 30 + 5 * n), None) for n in range(5)] + [(7, None, None), (8, "", None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id long")
    reworded = items[3][1].split()
    reworded[5], reworded[17] = "otherwise", "entirely"
    rows = ODD + [(50, prose(1, 100) + "\n" + items[0][1].upper() + "\n" + prose(2, 50)),
                  (51, prose(3, 77) + " " + " ".join(reworded)), (52, prose(5, 400))]
    found = decontaminate.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(50, 0), (51, 3)}
    assert decontaminate.find_benchmark_passages(table(spark, rows), benchmark.limit(0)).count() == 0
    assert decontaminate.common_length("abcbdab", "bdcaba") == 4


def test_benchmark_search_learns_from_every_document(spark, monkeypatch):
    passes, sum_over = [], decontaminate._sum_over
    monkeypatch.setattr(decontaminate, "_sum_over", lambda df, *rest: passes.append(df.count()) or sum_over(df, *rest))
    docs = spark.range(25_000).selectExpr("id doc_id", "concat('kan lord ', id) text")
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert decontaminate.find_benchmark_passages(docs, benchmark).count() == 0
    assert passes == [25_000, 25_000]


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a> menu</nav>
      <div class="cookie-notice">We use cookies &amp; more of them for the good of all of you.</div>
      <article><h1>Big&nbsp;news</h1><p>First <b>bold</b>
      line.<script>var a = "</p>";</script><p>Second &lt;line&gt;</p><form>Sign up</form></article>
      <div id="comments"><p>the first to say so</p></div><footer>(c)</footer>"""
    rows = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (3, "u", "plain", 5),
                                  (4, "u", "<p>cut <a href='x", 5)], "page_id long, url string, html string, id int")
    found = sorted(tuple(r) for r in html_text.extract_main_text(rows).fillna("").collect())
    assert found[0] == (1, "u", "Big news\nFirst bold line.\nSecond <line>")
    assert found[1:4] == [(2, "", ""), (3, "u", ""), (3, "u", "plain")]


def test_long_paragraphs_stay_in_languages_without_known_function_words():
    paragraph = "Kissa istui ikkunalla ja katseli, kuinka lumi satoi hiljaa pihan puiden oksille. " * 3
    assert html_text.main_text(f"<p>{paragraph}</p><p><a href=x>{paragraph}</a></p>") == paragraph.strip()


def test_empty_tables(spark, vocabularies):
    none = table(spark, [])
    for result in (bpe.encode_texts(none, vocabularies[0]), token_counts.count_tokens(none, vocabularies[1]),
                   line_dedup.drop_shared_lines(none), near_dedup.near_duplicates(none),
                   span_dedup.cut_repeated_passages(none), toxicity.score_toxicity(none, None),
                   quality.judge_quality(none, None)):
        assert result.count() == 0


def test_line_removal_takes_time_in_proportion_to_the_lines(spark):
    lines = [f"made-up line number {i}" for i in range(200_000)]
    docs = table(spark, [(1, lines[0]), (2, "\n".join(lines)), (3, "\n".join(lines[1:]))])
    kept = {r.doc_id: (r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept == {1: (0, lines[0]), 2: (1, "\n".join(lines[1:])), 3: (199_999, "")}


def test_only_the_cache_used_last_keeps_its_values():
    first, second = (WorkerCache(lambda keys: [key * 2 for key in keys]) for _ in range(2))
    assert first.lookup([1, 2])(2) == 4
    assert second.lookup([3])(3) == 6
    assert not first.young and list(second.young) == [3]
    assert first.lookup([1])(1) == 2


def test_benchmark_search_equals_comparing_every_passage_with_every_item(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "COSINES_AT_ONCE", 50)
    items = [(i, prose(900 + i, 40)) for i in range(12)]
    pick, rows = random.Random(8), []
    for i in range(60):
        words = prose(i, pick.randint(10, 300)).split()
        for _, text in pick.sample(items, pick.randint(0, 2)):
            # Some items are whole, some have lost or changed words.
            at, changed = pick.randint(0, len(words)), pick.choice([0, 0, 0.1, 0.6])
            words[at:at] = [pick.choice(WORDS) if pick.random() < changed else word for word in text.split()]
        rows.append((i, " ".join(words)))
    expected = set()
    for item_id, text in items:
        (item,) = decontaminate._items(spark.createDataFrame([(item_id, text)], "id long, text string").collect(), False)
        for i, doc in rows:
            words = decontaminate.words_of(doc)
            steps = range(len(words) // decontaminate.PASSAGE_STEP + 1)
            if any(decontaminate._match(item, words, step) for step in steps):
                expected.add((i, item_id))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_passages(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 20
