"""Text operators against brute force, the tokenizer libraries and exact round trips, on made-up rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from lotstats.llm import byte_bpe, decontamination, licenses, near_duplicates, token_store, toxicity
from lotstats.llm.words import words

ODD_TEXTS = [None, "", " \n\t ", "a", "Ünï cödé 漢字 ✨ <|endoftext|>", "x" * 30_000, "the cat's  hat \n\n 12,345!!", "la " * 20_000]
SCHEMA = "doc_id long, text string, TEXT_ID long, n_words string, token_ids string, licenses string"


def documents(spark, texts):
    """Rows with extra columns, some of which are named like those that operators add."""
    return spark.createDataFrame([(i, t, -i, "own", "own", "own") for i, t in enumerate(texts)], SCHEMA)


def sentences(rng, n, size=80, vocabulary=400):
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, size))) for _ in range(n)]


def test_words_are_those_of_the_pattern():
    for text in ODD_TEXTS + ["A-Z_az09 É é"]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert [w.decode() for w in words(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_leaks_match_brute_force(spark, block_chars):
    rng = random.Random(1)
    items = [("1", "Short one"), ("2", None), (None, "no id at all"), ("3", "")] + [(str(i), t) for i, t in enumerate(sentences(rng, 12, 30), 4)]
    texts = ODD_TEXTS + [f"{a}, {(items[rng.randrange(4, 16)][1]).upper()}! {b} short ONE" for a, b in zip(sentences(rng, 20), sentences(rng, 20))]
    texts.append(texts[-1])
    found = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), block_chars)
             .withColumn("n_hit", decontamination.leaked_words()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for k in range(max(1, len(w) - 9) if w else 0):
                window = w[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= {item_id} - {None}
        assert (found[i].n_words, found[i].n_hit, found[i].leaked_items) == (len(own), len(hit), sorted(ids))
        assert [w for s in found[i].leaked_spans for w in words(text[s.start:s.end])] == [own[k] for k in sorted(hit)]


def test_no_benchmark_no_leaks(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(documents(spark, ["some text"]), empty).first().leaked_spans == []
    assert decontamination.find_leaks(documents(spark, []), empty).count() == 0


def test_short_benchmark_items_drop_no_document(spark, scratch):
    passage = "one two three four five six seven eight nine Ten"
    items = [("1", "Paris"), ("2", "yes"), ("3", passage), ("4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, ["Yes, Paris is a city", "yes " * 12, f"so {passage.upper()}!", "one two three", None])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()) == [0, 1, 3, 4]


def test_bpe_equals_the_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own, special_tokens={})
    texts = ODD_TEXTS + sentences(random.Random(2), 20)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts), path), path).collect()
    assert {r.doc_id: (r.token_ids, bytes(r.decoded)) for r in rows} == {
        i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_words_are_cut_as_in_the_whole_text():
    rng, signs = random.Random(12), [*"ab1'.é漢½", *" " * 6, "\n", "\t", "\r\n", "\u00a0", "\u2003", "\u0085", "\x1c", "\u200b", "'ll", "\0"]
    texts = [None, "", "a ", " a", *("".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(4000))]
    packed = lambda pieces: [np.array([ord(c) for c in p + "|"], np.int32).tobytes() for p in pieces]
    ids, lengths = byte_bpe.PieceIds(packed, byte_bpe.SPLIT_PATTERN).encode(pa.array(texts))
    found = ["".join(map(chr, own)) for own in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == ["".join(p + "|" for p in regex.findall(byte_bpe.SPLIT_PATTERN, t or "")) for t in texts]


def test_frequent_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 10)
    asked = []
    pieces = byte_bpe.PieceIds(lambda new: asked.extend(new) or [b"\0\0\0\0"] * len(new), byte_bpe.SPLIT_PATTERN)
    for i in range(50):
        pieces.encode(pa.array([f"see the w{chr(97 + i % 26)}{'x' * i} and the rest"]))
    assert asked.count(" the") == 1 and len(pieces.recent) + len(pieces.older) < 30


def test_perfect_hash_has_a_slot_for_each_token():
    tokens = [str(i).encode() for i in range(1000)]
    table = byte_bpe.PerfectHash.build(tokens)
    assert [table.probe(t) for t in tokens] == list(range(1000)) and sorted(table.slots) == list(range(1000))


def test_token_files_give_back_the_library_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ODD_TEXTS + sentences(random.Random(3), 40)
    token_store.write_token_files(documents(spark, texts).repartition(5), path, 2, f"{scratch}/ids", shard_tokens=5000)
    rows, start = token_store.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect(), 0
    for row, text in zip(rows, texts, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_pieces_get_the_library_ids_in_one_call():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pieces = Tokenizer.from_file(path), [" the", "漢字", "é", " unusualest", "\n\n", "<|", "\0", "✨✨"]
    with open(path, encoding="utf-8") as file:
        encoder = token_store.PieceEncoder(file.read(), byte_bpe.SPLIT_PATTERN)
    assert encoder.prepare() is encoder.prepare()
    assert [np.frombuffer(p, "<u4").tolist() for p in encoder.encode_pieces(pieces)] == [library.encode(p).ids for p in pieces]


def test_latin_words_are_looked_up_without_the_pattern():
    known = byte_bpe.PieceIds(lambda pieces: [p.encode("utf-32-le") for p in pieces], byte_bpe.SPLIT_PATTERN)
    cut, split = [], known.split
    known.split = lambda text: (cut.append(text), split(text))[1]
    ids, lengths = known.encode(pa.array(["a plain wörd, don't", None, "and 漢字 plain"]))
    assert ("".join(map(chr, ids)), lengths.tolist()) == ("a plain wörd, don'tand 漢字 plain", [19, 0, 12])
    assert "漢字" in "".join(cut) and "plain" not in "".join(cut)


def test_grammar_reads_any_range():
    ids = np.random.default_rng(4).zipf(1.6, 20_000).clip(0, 90).astype(np.uint32)
    ids[5000:9000] = 7
    last = np.zeros(len(ids), bool)
    last[499::500] = True
    rules, symbols = token_store.compress(ids, last, 100)
    assert len(symbols) < len(ids) / 2
    lengths = token_store.expansion_lengths(rules, 100)
    reader = token_store.ShardReader(100, rules.astype("<u2").tobytes(), lengths.astype("<u4").tobytes(), symbols.astype("<u2").tobytes())
    for a, b in ((0, 20_000), (0, 0), (4321, 4322), (4990, 9001), (19_999, 20_000)):
        assert (reader.read(a, b) == ids[a:b]).all()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [None, "a", "A!"]
    for text in sentences(rng, 25, 120):
        texts.append(text)
        for _ in range(rng.randrange(6)):
            own = text.split()
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = "edited"
            texts.append(" ".join(own))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    linked = [[j for j in range(len(texts)) if i != j and sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in linked[i])]) for i in range(len(texts))]
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, classes[i], len(linked[i])) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_patience_alignment_finds_edited_notices(spark):
    mit = licenses.TEMPLATES["MIT"][1].replace("free of charge", "free of any charge")
    texts = [f"Intro words.\n{mit}\nmore", "Released under the MIT License. Released under the MIT License.", "we met under the old bridge", *ODD_TEXTS]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [(x.license, texts[0][x.start:x.end].split()[0]) for x in found[0]] == [("MIT", "Permission")] and found[0][0].coverage > 0.95
    assert [texts[1][x.start:x.end] for x in found[1]] == ["Released under the MIT License"] * 2
    assert all(found[i] == [] for i in range(2, len(texts)))


def test_neighbouring_licences_are_told_apart():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, licenses.COVERAGE)
    gnu, work = "GNU General Public License", "This work is licensed under"
    for text, names in {
        "Released under the BSD License.": ["LicenseRef-BSD"], "Released under the Foo License.": [], "Released under the MIT No Attribution License.": [],
        "Available under the MIT License or the BSD license": ["MIT"], "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"], "Licensed under CC BY-NC 3.0": ["CC-BY-NC-3.0"],
        f"{work} a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        f"{work} a Creative Commons Attribution-Non-Commercial 4.0 International License.": ["CC-BY-NC-4.0"],
        f"{work} the {gnu}, version 2. See section 3.": ["GPL-2.0"], f"{work} the {gnu} v3.0": ["GPL-3.0"], f"{work} the {gnu}.": ["LicenseRef-GPL"],
        f"{work} the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"], f"{work} version 3 of the {gnu}": ["GPL-3.0"],
    }.items():
        assert [n for n, *_ in scanner.scan(text)] == names, text
    for name, texts in licenses.TEMPLATES.items():
        assert [[n for n, *_ in scanner.scan(f"Some words. {t} More words.")] for t in texts] == [[name]] * len(texts)


def test_toxicity_is_learned_and_held_out(spark):
    """Made-up insults in one text of five; labels exist for all texts."""
    rng = random.Random(6)
    toxic = [i % 5 == 0 for i in range(1500)]
    texts = [t + " you glork snarp" * 2 * x for t, x in zip(sentences(rng, 1500), toxic)]
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(toxic)] + [(9999, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.learn_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).withColumn("fold", toxicity.fold("doc_id")).filter("fold = 0").collect()
    assert np.mean([(r.toxicity >= 0.5) == toxic[r.doc_id] for r in rows]) > 0.97
    odd = [r.toxicity for r in toxicity.score_toxicity(documents(spark, ODD_TEXTS), model).collect()]
    assert all(0 <= s < 0.5 for s in odd)


def test_toxicity_without_labels(spark):
    model = toxicity.learn_toxicity(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [round(r.toxicity, 9) for r in toxicity.score_toxicity(documents(spark, ["a b", None]), model).collect()] == [0.0, 0.0]
