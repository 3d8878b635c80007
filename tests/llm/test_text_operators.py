"""Text operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import decontamination, exact_dedup, near_dedup, packing, reports, substring_dedup, toxicity, words
from marquee.operators.components import edge_components

DOCS = "doc_id long, text string, source string, size long, score string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "don't", "x,y"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 4, 30, 200])))) for i in range(60)]
    texts += [(100 + i, f"{a}\t{passage} \n{b}") for i, (a, b) in enumerate(zip("abcdef", "uvwxyz"))]
    texts += [(200, None), (201, ""), (202, " \n"), (203, passage), (204, passage.replace(" ", "  ")), (203, passage)]
    return [*texts, (300, " ".join(rng.choices(vocabulary, k=5000)) + " " + passage), (None, passage)]


def test_words_match_the_patterns(odd_texts):
    texts = [t for _, t in odd_texts]
    for alphabet, pattern in ((words.SPACED, r"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        w = words.split(pa.array(texts), alphabet)
        lower = alphabet is words.ALPHANUMERIC
        found = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "") if lower else t or "") for t in texts]
        assert np.diff(w.first).tolist() == [len(f) for f in found]
        named = dict(zip([x for f in found for x in f], w.hash.tolist()))
        assert len(set(named.values())) == len(named)


def test_passages_equal_brute_force(spark, odd_texts):
    texts = list(dict.fromkeys((i, t) for i, t in odd_texts if i is not None))
    seen, expected = set(), {}
    for doc, text in sorted(texts, key=lambda x: x[0]):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        stays = [True] * len(w)
        for at in range(len(w) - 19):
            window = tuple(w[at : at + 20])
            if window in seen:
                stays[at : at + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(x for x, stay in zip(w, stays) if stay)
        expected[doc] = (len(w), len(w) - sum(stays), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_contamination_equals_brute_force(spark, odd_texts):
    passage = next(t for i, t in odd_texts if i == 203)
    items = [("a", passage.upper()), ("b", "w1 W2"), ("c", None), ("d", "?"), ("e", "unseen words stand here"), ("a2", passage)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for doc, text in odd_texts:
        w, hit, names = split(text), set(), set()
        for name, item in items:
            iw = split(item)
            n = min(10, len(iw))
            windows = {tuple(iw[i : i + n]) for i in range(len(iw) - n + 1)} if iw else set()
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names.add(name)
        expected[doc, len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)] += 1
    found = decontamination.find_contamination(documents(spark, odd_texts), spark.createDataFrame(items, "item_id string, text string"))
    assert Counter(tuple(r) for r in found.drop("items").collect()) == expected


def test_exact_copies_equal_brute_force(spark, odd_texts):
    groups = {}
    for doc, text in odd_texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    docs = documents(spark, odd_texts)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    for blocks in (1, exact_dedup.FILTER_BLOCKS):  # a filter that is far too small changes nothing
        assert Counter(tuple(r) for r in exact_dedup.duplicate_groups(docs, blocks).collect()) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(min(i for i in ids if i is not None) for ids in groups.values())


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    text = lambda n: [f"t{rng.randrange(5000)}" for _ in range(n)]
    base, rows = text(300), []
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(300)] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    rows += [(100 + i, " ".join(text(200))) for i in range(40)] + [(200, None), (201, ""), (None, "x y"), (5, rows[5][1])]
    docs = documents(spark, rows)
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert {classes[i] for i in range(40)} == {0}
    assert all(classes[i] == i for i in range(100, 140)) and classes[201] == 200 and classes[None] is None
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([0, *range(100, 140), 200, None], key=str)


def _edited(rng, base, edits, name):
    copy = list(base)
    for n, at in enumerate(rng.sample(range(len(base)), edits)):
        copy[at] = f"{name}x{n}"
    return " ".join(copy)


def test_copies_are_joined_through_an_original_with_any_id(spark):
    """Copies are 0.84 similar to their original, but only about 0.7 to one another."""
    rng = random.Random(11)
    base = [f"t{rng.randrange(5000)}" for _ in range(300)]
    rows = [(i, " ".join(base) if i == 500 else _edited(rng, base, 5, f"e{i}")) for i in range(1000)]
    flat = np.full(near_dedup.CELLS, 3.0, dtype=np.float32)
    links = near_dedup.near_duplicate_links(documents(spark, rows), flat)
    assert {(r.node, r.component) for r in edge_components(links.select("a", "b")).collect()} == {(i, 0) for i in range(1000)}


def test_a_unique_text_stays_when_its_id_is_shared(spark):
    rng = random.Random(14)
    text = lambda: [f"t{rng.randrange(50_000)}" for _ in range(300)]
    base, other = text(), " ".join(text())
    rows = [(1, " ".join(base)), (7, _edited(rng, base, 1, "e")), (7, other), *((10 + i, " ".join(text())) for i in range(20))]
    left = near_dedup.drop_near_duplicates(documents(spark, rows))
    assert {(r.doc_id, r.text) for r in left.collect()} == {rows[0], *rows[2:]}


def test_similarity_does_not_depend_on_the_size_of_a_group(spark):
    """A third of all rows are copies with two edits each: two of them are 0.87 similar in plain shingles."""
    rng = random.Random(13)
    text = lambda: [f"t{rng.randrange(50_000)}" for _ in range(300)]
    base = text()
    rows = [(i, _edited(rng, base, 2, f"e{i}")) for i in range(200)] + [(200 + i, " ".join(text())) for i in range(400)]
    idf = near_dedup.rarity(documents(spark, rows))
    texts = pa.array([t for _, t in rows[:200]])
    found = near_dedup.similarities(texts[:-1], texts[1:], idf)
    assert found.min() > 0.8


def test_every_link_within_a_bucket_is_found(spark):
    """Chains whose neighbours alone are alike, all sharing half of their text."""
    rng = random.Random(12)
    shared, rows, expected = [f"s{i}" for i in range(200)], [], set()
    for chain in range(12):
        own = [f"c{chain}w{i}" for i in range(100 + 20 * 25)]
        for i in range(25):
            rows.append((len(rows), " ".join(shared + own[20 * i : 20 * i + 100])))
            expected.add((len(rows) - 1, 25 * chain))
    rng.shuffle(rows)
    flat = np.full(near_dedup.CELLS, 3.0, dtype=np.float32)
    links = near_dedup.near_duplicate_links(documents(spark, rows), flat)
    assert {(r.node, r.component) for r in edge_components(links.select("a", "b")).collect()} == expected


def test_every_link_within_a_long_bucket_is_found(spark):
    """A few pairs among many texts that share most of their words, in buckets of several blocks; and a group that fills some."""
    rng = random.Random(15)
    shared, rows, expected = [f"s{i}" for i in range(300)], [], set()
    for pair in range(150):
        own, start = [f"p{pair}w{i}" for i in range(80)], 30 if pair < 8 else 40
        rows += [(2 * pair, " ".join(shared + own[:40])), (2 * pair + 1, " ".join(shared + own[start : start + 40]))]
        expected |= {(2 * pair, 2 * pair), (2 * pair + 1, 2 * pair)} if pair < 8 else set()
    own = [f"g{i}" for i in range(40)]
    for i in range(40):
        rows.append((1000 + i, " ".join(shared + own[:i] + [f"e{i}"] + own[i + 1 :])))
        expected.add((1000 + i, 1000))
    rng.shuffle(rows)
    flat = np.full(near_dedup.CELLS, 3.0, dtype=np.float32)
    links = near_dedup.near_duplicate_links(documents(spark, rows), flat, run=8)
    assert {(r.node, r.component) for r in edge_components(links.select("a", "b")).collect()} == expected


def test_draws_agree_as_often_as_texts_are_similar():
    a = [f"a{i}" for i in range(400)]
    b = a[:320] + [f"b{i}" for i in range(80)]
    texts, idf = pa.array([" ".join(a), " ".join(b)]), np.full(near_dedup.CELLS, 3.0, dtype=np.float32)
    drawn = near_dedup._draw(texts, idf, 600)[0]
    true = near_dedup.similarities(texts[:1], texts[1:], idf)[0]
    assert true == pytest.approx(316 / (396 + 80), abs=1e-6) and abs((drawn[0] == drawn[1]).mean() - true) < 0.08


def test_pieces_are_whole_and_sequences_gapless(spark, odd_texts):
    from tokenizers import Tokenizer

    definition = reports.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    odd = [*odd_texts, (400, "ΟΔΟΣ İx é <|endoftext|> <|ENDOFTEXT|> a\x1cb")]
    rows = packing.pack_documents(documents(spark, odd), definition, capacity=64).collect()
    expected = Counter()
    for doc, text in odd:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            expected[doc, piece, at, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def _fewest(items, capacity):
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            at = rooms.index(room)
            place(i + 1, rooms[:at] + [room - items[i]] + rooms[at + 1 :])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_dominance_reduction_keeps_the_optimum():
    rng = random.Random(1)
    for _ in range(200):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        lengths = packing._Lengths(Counter(items))
        fixed = sum(p.times for p in packing.reduce_dominated(lengths, 20))
        rest = [length for length, n in lengths.left.items() for _ in range(n)]
        assert fixed + (_fewest(sorted(rest, reverse=True), 20) if rest else 0) == _fewest(items, 20)


def test_toxicity_learns_words_and_not_groups():
    # Made-up labelled sentences: one group is mentioned in most insults.
    rng = random.Random(2)
    filler = [f"f{i}" for i in range(50)]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        insult = ["nasty"] if toxic and rng.random() < 0.5 else []
        rows.append((" ".join([*rng.choices(filler, k=8), group, *insult]), int(toxic)))
    table = pa.table({"text": [t for t, _ in rows], "toxic": [y for _, y in rows]})
    neutral, insult = pa.array(["f1 f2 women f3"]), pa.array(["f1 nasty f3"])
    plain, fair = toxicity.fit(table, swap_penalty=0.0), toxicity.fit(table)
    assert toxicity.scores(neutral, fair)[0] < 0.5 < toxicity.scores(neutral, plain)[0]
    assert toxicity.scores(insult, fair)[0] > 0.5
    for labels in ([], [1], [0, 0]):
        model = toxicity.fit(pa.table({"text": pa.array(["a"] * len(labels), pa.string()), "toxic": pa.array(labels, pa.int64())}))
        assert toxicity.scores(pa.array([None, "", "a"], pa.string()), model).round().tolist() == [float(sum(labels) > 0)] * 3


def test_toxicity_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in reports.table(spark, root, "labels").collect()}
    rows = [r for r in reports.toxicity_scores(spark, root).where("held_out").collect() if r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.97


def test_near_duplicate_recall_over_all_pairs(spark):
    """At least nine tenths of the true links between different texts of the crawl join a class."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    idf = near_dedup.rarity(docs)
    firsts = docs.groupBy("text").agg({"doc_id": "min"}).toDF("text", "doc_id").orderBy("doc_id").toArrow().combine_chunks()
    texts, ids = firsts.column("text").combine_chunks(), firsts.column("doc_id").to_numpy()
    text, shingle, count, _ = near_dedup.shingles(texts)
    weight = (count * idf[near_dedup._cell(shingle)]).astype(np.float64)
    total = np.bincount(text, weight, minlength=len(ids))
    # Every pair that shares a shingle of its rarer half, which any true link does.
    by_shingle = defaultdict(list)
    for t, s, w in zip(text.tolist(), shingle.tolist(), weight.tolist()):
        by_shingle[s].append((t, w))
    shared = Counter()
    for rows in by_shingle.values():
        if len(rows) <= 200:
            for i, (a, x) in enumerate(rows):
                for b, y in rows[:i]:
                    shared[b, a] += min(x, y)
    likely = [(a, b) for (a, b), w in shared.items() if w >= 0.4 * max(total[a], total[b])]
    x, y = np.array(likely).T
    true = near_dedup._similar_pairs(texts, x, y, idf) >= near_dedup.SIMILARITY
    joined = np.array([classes[ids[a]] == classes[ids[b]] for a, b in zip(x[true], y[true])])
    assert true.sum() >= 30 and joined.mean() >= 0.9


@pytest.mark.parametrize("operator", [exact_dedup.duplicate_groups, near_dedup.near_duplicate_classes, substring_dedup.remove_repeats])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_empty_documents_table_in_other_operators(spark):
    none = documents(spark, [])
    assert packing.pack_documents(none, reports.tokenizer_definition()).count() == 0
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_contamination(none, items).count() == 0
    assert not decontamination.find_contamination(documents(spark, [(1, "a b")]), items).first().contaminated
