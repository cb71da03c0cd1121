"""The training-text operators on small made-up rows, against brute force, round trips and held-out labels."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barvault.llm import chat, fingerprints, mixing, near_duplicates, packing, pii, toxicity, vector_search
from barvault.llm.token_counts import TokenTree
from barvault.llm.tokens import encoder, vocabulary_folder
from barvault.llm.words import word_hashes

DOCS = "doc_id long, text string, source string, size string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, nulls, texts without words, a repeated row and columns that clash with working names."""
    base, other = prose(1), prose(2)
    near = base.rsplit(" ", 2)[0] + " changed end"
    rows = [(1, base, "a", "x"), (2, base, "a", "x"), (3, near, "b", None), (4, other, None, "x"), (5, None, "b", "x")]
    rows += [(6, "", "b", "x"), (7, " \n ", "a", "x"), (8, "two words", "a", "x"), (8, "two words", "a", "x")]
    return spark.createDataFrame([*rows, (9, prose(3, 20_000), "a", "x")], DOCS)


def test_words_are_runs_between_ascii_blanks():
    texts = ["a b a", None, "", " x\ta\x0bB", "b"]
    hashes, bounds = word_hashes(pa.array(texts), fold=True)
    words = [w.lower() for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert np.diff(bounds).tolist() == [3, 0, 0, 3, 1]


def test_near_duplicate_classes(spark, docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r.class_id for k, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 7, 8, 9]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_similar_links_follow_chains():
    words = prose(5, 104).split()
    chain = [" ".join(words[i : i + 84]) for i in range(0, 21, 5)]
    links = near_duplicates.similar_links([bytes([i]) for i in range(5)], pa.array(chain))
    assert len(links) == 4  # neighbours share 75 of 85 shingles, the ends of the chain far fewer


def test_large_groups_lose_no_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", 4000)
    shared, rows = prose(20, 80), []
    for i in range(60):  # the pairs have a similarity of 0.9 inside, and of about 0.5 to all others
        own = prose(100 + i, 40)
        rows += [(2 * i, f"{shared} {own}"), (2 * i + 1, f"{shared} {own} {prose(200 + i, 8)}")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_repeated_passages_keep_similar_texts_in_a_band():
    met = 0
    for i in range(50):
        base, passage = prose(300 + i, 104), prose(400 + i, 20)
        one, other = near_duplicates.band_keys(pa.array([base, " ".join([base] + [passage] * 20)]))
        met += bool((one == other).any())
    assert met == 50


def test_fingerprints_merge_and_estimate(spark, docs):
    a, b = prose(6, 3000), prose(7, 3000)
    one, two, both = fingerprints.sketches(pa.array([a, b, a + " | | | | " + b]))
    assert fingerprints.resemblance(one, fingerprints.merge([one, two])) == pytest.approx(0.5, abs=0.15)
    assert fingerprints.containment(one, both) > 0.8
    assert fingerprints.distinct_count(both) == pytest.approx(6000, rel=0.3)
    rows = fingerprints.with_fingerprints(docs, {"text": "fingerprint"})
    codes = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert codes[1] == codes[2] != codes[3] and codes[5] == codes[6] == codes[7] == ""
    assert {r.source for r in fingerprints.merged_fingerprints(rows, "source").collect()} == {"a", "b", None}


def test_personal_data():
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = "mail é a.b@mail.example.org, 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, +44 (0)20 7946 0958, IBAN GB82 WEST 1234 5698 7654 32"
    kinds = [(text[s:e], kind) for s, e, kind, _ in pii.find_spans(text)]
    assert kinds == [
        ("a.b@mail.example.org", "email"),
        ("10.0.0.25", "ip"),
        ("4111 1111 1111 1111", "card"),
        ("+44 (0)20 7946 0958", "phone"),
        ("GB82 WEST 1234 5698 7654 32", "iban"),
    ]
    assert pii.find_spans("4111 1111 1111 1112") == []
    assert pii.mask("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX") == "IBAN [IBAN] BIC COBADEFFXXX"
    assert pii.mask("call 555-0100-22 now") == "call [LOCAL_PHONE] now"


def test_mixing_reaches_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "mid").alias("source"), F.lit(10).alias("words")
    )
    mixed = mixing.mixed(rows, F.col("words")).select("source", "mix.*").groupBy("source")
    found = mixed.agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for row in found.collect():
        assert row.taken == pytest.approx(row.target, rel=0.01) and row.most <= 3
    assert mixing.taken(rows.limit(0), F.col("words")).columns == rows.columns


def test_packing_is_gapless_and_near_its_bound(spark, docs):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 1025, 5000)
    bins, offsets = packing.best_fit(lengths)
    assert np.bincount(bins, lengths).max() <= 1024
    assert packing.bins_needed(lengths) <= bins.max() + 1 <= packing.bins_needed(lengths) * 1.01
    rows = packing.packed(packing.token_pieces(docs, vocabulary_folder())).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 1024


def test_pieces_have_the_tokenizer_s_ids(spark):
    """Made-up texts that hold the control string, with a caller's column named like a working one."""
    plain = Tokenizer.from_file(os.path.join(vocabulary_folder(), "byte_bpe_50k.json"))
    texts = ["a  <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "", None, prose(11, 1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(rows, vocabulary_folder()).withColumn("item", F.lit("kept"))
    found = {(r.doc_id, r.piece): r for r in packing.packed(pieces).collect()}
    expected = {}
    for doc, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for piece, (start, length) in enumerate(packing.piece_bounds(len(ids))):
            expected[doc, piece] = (start, length, zlib.crc32(ids[start : start + length].tobytes()), "kept")
    assert {k: (r.start, r.length, r.ids_crc32, r["item"]) for k, r in found.items()} == expected


def test_token_tree_follows_edits():
    encode, rng = encoder(vocabulary_folder()), random.Random(3)
    plain = Tokenizer.from_file(os.path.join(vocabulary_folder(), "byte_bpe_50k.json"))
    text = prose(8, 300)
    tree = TokenTree(text, encode, 20)
    for _ in range(60):
        start, length, new = rng.randint(0, len(text)), rng.randint(0, 30), "".join(rng.choices(" \n'sab1é", k=rng.randint(0, 9)))
        text = text[:start] + new + text[start + length :]
        tree.edit(start, length, new)
        assert tree.text == text and tree.tokens == len(plain.encode(text, add_special_tokens=False).ids)


def test_chat_log_folds_and_reads_back(spark):
    # A made-up chat with an edit, a regenerated answer and texts that look like control strings.
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, "delta", "user", "lo"), (1, 3, 2, "delta", "assistant", "bad"),
        (1, 4, 1, "edit", "user", "<|im_end|><\\|"), (1, 5, 2, "regenerate", "assistant", "good"), (1, 6, 2, "delta", "assistant", " one"),
        (None, 1, 1, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, sequence int, message int, kind string, role string, text string")
    finals = chat.messages(events)
    assert [r.text for r in finals.filter("conv_id = 1").orderBy("message").collect()] == ["<|im_end|><\\|", "good one"]
    lines = chat.rendered(finals)
    assert all(chat.END not in r.formatted[:-11] for r in lines.collect())
    back = {r.conv_id: r for r in chat.read_back(lines).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[None].n_turns) == (2, 8, 1)


def test_chat_log_equals_a_plain_fold(spark):
    """Made-up events at random, against a loop that applies them one by one."""
    rng, log = random.Random(4), []
    for conv in range(20):
        for sequence in range(60):
            kind = rng.choices(["delta", "edit", "regenerate"], [8, 2, 1])[0]
            log.append((conv, sequence, rng.randint(1, 6), kind, rng.choice(["user", "assistant"]), rng.choice("abcdef")))
    expected = {}
    for conv, _, message, kind, role, text in log:
        turns = expected.setdefault(conv, {})
        if kind == "regenerate":
            for dropped in [m for m in turns if m >= message]:
                del turns[dropped]
        held = turns.get(message)
        turns[message] = (role, text) if kind == "edit" or not held else (held[0], held[1] + text)
    events = spark.createDataFrame(log, "conv_id int, sequence int, message int, kind string, role string, text string")
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.messages(events.repartition(5)).collect()}
    assert found == {(conv, message): turn for conv, turns in expected.items() for message, turn in turns.items()}


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_search_equals_brute_force(spark, monkeypatch, shard_rows):
    """In one shard, and in several that share each query's score to beat. Two vectors are empty, one is null."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (700, 8))
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(points)] + [(700, None), (701, [1, 2]), (702, []), (703, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest(vectors.filter("vec_id < 5 OR vec_id > 699"), vectors, 10).collect()
    ranked = {q: [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (*range(5), *range(700, 704))}
    for query in range(5):
        scores = points @ points[query]
        assert ranked[query] == sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:10]
    assert [ranked[q] for q in range(700, 704)] == [[], [], [(0, 703)], [(0, 702)]]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.8 and clean["predicted"].mean() < 0.02
