"""All stages of the corpus pipeline on a small made-up corpus, against the plain rules."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in "aeiou" for c in ("n", "rd", "st", "ll")]
INSULTS = ["zubble", "zubbler", "grumfot", "grumfots", "vexnit"]
FOOTER = "all of these rights are reserved"


def prose(seed, count, more=()):
    pick = random.Random(seed)
    words = [pick.choice(WORDS) for _ in range(count)]
    for word in more:
        words[pick.randrange(count)] = word
    return " ".join(words)


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch):
    texts = {i: prose(i, 80) for i in range(400)}
    toxic = set(range(1, 400, 4))
    for i in toxic:
        texts[i] = prose(i, 80, random.Random(i).choices(INSULTS, k=12))
    texts[400] = texts[0]  # a copy
    texts[402] = prose(2, 80) + " andone"  # and a near one
    benchmark = [(i, prose(1000 + i, 40)) for i in range(3)]
    texts[404] = f"{prose(404, 60)} {benchmark[1][1]} {prose(405, 60)}"
    texts[406], texts[408] = f"{prose(406, 60)}\n{FOOTER}", f"{FOOTER}\n{prose(408, 60)}"
    texts[410] = None
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    for name, table, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int"),
            ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(table, schema).write.parquet(f"{scratch}/{name}.parquet")

    kept = {i: text for i, text in texts.items() if i not in toxic | {402, 404}}
    kept[400] = ""  # its only line is in document 0
    kept[408] = prose(408, 60)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in kept.items()}
    assert {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, scratch).collect()} == expected
