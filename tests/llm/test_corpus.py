"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import collections
import hashlib
import os
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import (exact_copies, fingerprints, language, mixture, near_copies, ngram_model, packing, quality,
                            toxicity, warc)
from reviewlens.llm.words import Words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, component long, kept string"


def _texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.choice([3, 5, 40, 200]))] for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base[:20]:  # near copies: one word replaced, or a few added
        for _ in range(3):
            c = list(b)
            c[rng.randrange(len(c))] = word()
            texts.append(" ".join(c + [word()] * rng.randint(0, 3)))
    return [*texts, *texts[:6], texts[0].replace(" ", "\t\n"), texts[1].upper(), None, None, "", "  \n", "one", "\x0b x",
            "long " * 30_000, "<|endoftext|> it's 12%́ İ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", None, 1, "x")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows, percent=85):
    sets = {r.doc_id: _shingles(r.text) for r in rows}
    return _labels(sets, [(a, b) for a in sets for b in sets if a < b and sets[a] and
                          100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]), sets


def _labels(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_word_hashes_tell_words_apart():
    words = Words(pa.array(["ab ba  AB\tabc", None, "", "ab"]).slice(0))
    assert words.counts.tolist() == [4, 0, 0, 1]
    assert len(set(words.hashes.tolist())) == 3 and words.hashes[0] == words.hashes[2] == words.hashes[4]


@pytest.mark.parametrize("block", [4096, 4])
def test_near_copies_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)  # the small one splits groups by bucket
    label, sets = _components(docs.collect())
    got = near_copies.near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_far_apart_in_a_large_template_group(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    rng = random.Random(3)
    words = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    page, shared = words(182), [words(8) for _ in range(150)]
    # Every page is 80% like the others, and 87% like the one 150 places on.
    rows = [(i, " ".join(page[:90] + shared[i % 150] + words(10) + page[90:])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    label, _ = _components(docs.collect())
    assert set(label.values()) == set(range(150))
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()} == label


def test_exact_copies_match_brute_force(docs):
    plain = {r.doc_id: exact(r.text) for r in docs.collect()}
    groups = collections.defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    for capacity in (1 << 24, 2000):  # the small one splits buckets
        for r in exact_copies.exact_copies(docs, capacity).collect():
            own = groups[plain[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
            assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def exact(text):
    out, space = [], False
    for c in text or "":
        if c in " \t\n\x0b\x0c\r":
            if not space:
                out.append(" ")
            space = True
        else:
            out.append(c)
            space = False
    return "".join(out)


def test_repeated_rows_leave_one(docs):
    kept = exact_copies.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) and kept.count() == len({exact(r.text) for r in docs.collect()})


def test_mixture_meets_targets(spark, docs):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") * 7919 % 500).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("a")).when(F.col("id") % 30 > 0, F.lit("b")).alias("source"))
    rows = mixture.mixture(many, block=300).collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 3 for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.size * r.copies
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - sum(r.size for r in rows)) < 1
    assert all(abs(taken[s] - t) < 0.005 * t for s, t in targets.items())
    again = mixture.mixture(many.repartition(7), block=300).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}
    assert mixture.mix(docs).columns == docs.columns


def test_packing_is_an_exact_cover(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    rows = packing.pack(docs, TOKENIZER).collect()
    sequences, covered = collections.defaultdict(list), collections.Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert len(piece) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_patterns_hold_demand_near_the_bound():
    rng = random.Random(2)
    demand = {size: rng.randint(1, 400) for size in range(3, 257, 5)}
    plan = packing.patterns(demand, 256)
    held = collections.Counter()
    for times, items in plan:
        assert sum(s * n for s, n in items.items()) <= 256
        for size, n in items.items():
            held[size] += times * n
    assert held == demand
    assert len(plan) and sum(t for t, _ in plan) <= 1.1 * sum(s * n for s, n in demand.items()) / 256 + len(demand)


def test_fingerprints(docs):
    rows = docs.select("doc_id", "text", fingerprints.fingerprint("text").alias("p")).collect()
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[exact(r.text).strip().lower() if (r.text or "").isascii() else r.text].add(r.p)
    assert all(len(p) == 1 for p in by_text.values())
    sets = {r.doc_id: _shingles(r.text) for r in rows}
    for r in fingerprints.similar_documents(docs).collect():
        a, b = sets[r.doc_id], sets[r.like_id]
        assert r.similarity == pytest.approx(len(a & b) / len(a | b)) and r.similarity >= 0.8


def test_similar_documents_connect_all_that_are_alike(spark, docs):
    rng = random.Random(4)
    words = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    page = words(160)
    # The last two are 85% alike; the 40 before them hold the same page, but are under 75% like any other.
    rows = [(i, " ".join(page + words(50 if i < 40 else 14))) for i in range(42)]
    for table in (spark.createDataFrame(rows, "doc_id long, text string"), docs):
        label, sets = _components(table.collect(), 80)
        links = fingerprints.similar_documents(table).collect()
        assert _labels(sets, [(r.like_id, r.doc_id) for r in links]) == label


@pytest.mark.parametrize("block", [4096, 8])
def test_every_link_between_similar_documents_is_found_once(spark, docs, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)  # the small one cuts groups into several blocks
    rng = random.Random(5)
    page = [str(rng.randrange(10**9)) for _ in range(200)]
    # Pages from one template, each with some places changed: many pairs are similar, but not all.
    pages = [" ".join("x%d" % rng.randrange(10**9) if rng.random() < rate else w for w in page)
             for rate in (0.005, 0.01, 0.02, 0.03) for _ in range(10)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate([*pages, *pages[:3], pages[0]])], "doc_id long, text string")
    for table in (made, made.union(made), docs.select("doc_id", "text")):
        label, sets = _components(table.collect(), 80)
        alike = {(b, a) for a in sets for b in sets if a < b and sets[a] and
                 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
        first = {i: min(j for j in sets if sets[j] == s) for i, s in sets.items()}
        links = [(r.doc_id, r.like_id) for r in fingerprints.similar_documents(table).collect()]
        assert sorted(links) == sorted((a, b) for a, b in alike if first[b] == b and first[a] in (a, b))
        counts = collections.Counter(i for pair in alike for i in pair)
        found = {(r.doc_id, r.similar_id, r.n_similar) for r in fingerprints.count_similar(table).collect()}
        assert found == {(i, label[i], counts[i]) for i in sets}


def test_language_of_unseen_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = language.language_model(docs.where("doc_id % 3 > 0"), language.default_vocabulary())
    found = language.identify(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x" * 50_000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_unseen_labels(spark, data_root, module, column):
    root = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    fit = module.quality_model if column == "quality" else module.toxicity_model
    score = module.quality_score if column == "quality" else module.toxicity_score
    model = fit(docs, labels.where("doc_id % 4 > 0"))
    rows = docs.select("doc_id", score(model).alias("score")).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.3) == r[column] for r in rows) >= 0.94 * len(rows)
    none = fit(docs.limit(0), labels.limit(0))
    assert all(0 <= r[0] <= 1 for r in docs.limit(5).select(score(none)).collect())


def test_ngram_model_is_a_distribution(spark):
    docs = spark.createDataFrame([(1, "a b a b c"), (2, "A b"), (3, None), (4, "c")], "doc_id long, text string")
    model = ngram_model.fit(docs)
    assert (model.tokens, model.words) == (12, 4)
    # After "a": each known word, the end, and one share for everything unseen.
    ask = spark.createDataFrame([(0, "a"), (1, "a a"), (2, "a b"), (3, "a c"), (4, "a zz")], "doc_id long, text string")
    rows = {r.doc_id: r for r in ngram_model.score(ask, model).collect()}
    start = spark.createDataFrame([(0, "")], "doc_id long, text string")
    assert ngram_model.score(start, model).first().n_tokens == 1
    assert [rows[4].n_tokens, rows[4].n_known] == [3, 2]
    assert rows[2].score > rows[3].score > rows[4].score


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 100
    pages = [(1, "http://a/ b", big), (2, None, big), (5, "u", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None),
             (7, "u", ""), (8, "u", "\n\n"), (9, "u", "x\n" * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(df, str(tmp_path / "streams"))
    index = warc.normalise(spark, str(tmp_path / "streams"), f"file://{tmp_path}/archives")
    rows = {int(r.record_id[10:-1]): r for r in warc.read_records(index).collect()}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert rows[i].record_type == ("revisit" if i in (1, 2) else "response")
        assert rows[i].refers_to == ("<urn:page:5>" if i in (1, 2) else None)
        assert rows[i].payload == (b"" if i in (1, 2) else payload)


def test_empty_tables(empty):
    assert near_copies.near_copies(empty).count() == 0
    assert exact_copies.exact_copies(empty).count() == 0
    assert mixture.mixture(empty).count() == 0
    assert packing.pack(empty, TOKENIZER).count() == 0
    assert fingerprints.similar_documents(empty).count() == 0
    assert ngram_model.score(empty, ngram_model.fit(empty)).count() == 0


def test_pipeline_keeps_one_of_two_texts_that_are_82_percent_alike(spark):
    words = [str(i) for i in range(200)]
    other = words[:90] + [f"x{i}" for i in range(15)] + words[105:]
    a, b = _shingles(" ".join(words)), _shingles(" ".join(other))
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()] == [1]


def test_pipeline_stages_keep_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).cache()
        assert out.columns == docs.columns and out.count() > 0
        if name != "mixture":
            assert out.count() <= count
        count, docs = out.count(), out
    assert corpus_pipeline.run(spark, odd).count() > 0
