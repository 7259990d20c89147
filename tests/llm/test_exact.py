"""Operators with an exact answer, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exchange, interpolation, packing, packs, personal_data, prefix_tree_join, quality_rules, substring_dedup
from ledgerlens.llm.exchange import crc_part

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_language_model_base_and_normalisation(docs, texts, nothing):
    found = by_id(interpolation.interpolated_scores(docs, crc_part("doc_id", 10) != 0))
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i in [*texts, 3] if not held[i] for w in [*words(texts[i]), None])
    total = sum(counts.values())
    for i, text in texts.items():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held[i], len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and -math.inf < row["score"] < 0
    assert interpolation.interpolated_scores(nothing, F.lit(True)).count() == 0


def test_mixture_weights_sum_to_one():
    rows = np.random.default_rng(1).random((500, 3))
    weights = interpolation.fit_weights(rows, np.arange(500) % 5)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0


def test_weights_learn_from_every_tuning_document(spark, monkeypatch):
    texts = [f"a b{i % 7} a c{i % 3}" for i in range(900)]
    seen = []
    fit = interpolation.fit_weights
    monkeypatch.setattr(interpolation, "fit_weights", lambda e, b, *n: seen.append((e, *(n or [np.ones(len(b))]))) or fit(e, b, *n))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    interpolation.interpolated_scores(docs, F.lit(True)).count()
    (estimates, times), = seen
    assert times.sum() == 5 * len(texts)
    # each text is judged by the counts of the others
    pairs, single = Counter(), Counter()
    for t in texts:
        tokens = ["<", *t.split(), ">"]
        pairs.update(zip(tokens, tokens[1:]))
        single.update(tokens[:-1])
    wanted = 0.0
    for t in texts:
        tokens = ["<", *t.split(), ">"]
        mine, own = Counter(zip(tokens, tokens[1:])), Counter(tokens[:-1])
        wanted += sum(n * (pairs[p] - n) / (single[p[0]] - own[p[0]]) for p, n in mine.items())
    assert math.isclose(times @ estimates[:, 0], wanted, rel_tol=1e-9)


def test_near_duplicate_groups(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = prefix_tree_join.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]]) for r in rows)
    assert len(set(group.values())) < len(group)
    assert prefix_tree_join.near_duplicate_groups(nothing).count() == 0


def test_large_clusters_are_joined_in_chunks(docs, monkeypatch):
    whole = by_id(prefix_tree_join.near_duplicate_groups(docs))
    for sets, shared in ((3, 1), (3, 16), (8, 2)):
        monkeypatch.setattr(prefix_tree_join, "CHUNK_SETS", sets)
        monkeypatch.setattr(prefix_tree_join, "SHARED_SETS", shared)
        assert by_id(prefix_tree_join.near_duplicate_groups(docs)) == whole


def test_families_that_only_later_chunks_link():
    """Comparing one part of the sets with the rest finds the links that a full comparison finds."""
    pick = np.random.default_rng(3)
    base = [np.sort(pick.choice(5000, 40, replace=False)).astype(np.uint64) for _ in range(6)]
    sets = [np.unique(np.append(np.delete(base[i % 6], pick.integers(0, 40, i % 4)), np.uint64(6000 + i))) for i in range(60)]
    whole = prefix_tree_join.linked_groups(sets)
    family = np.where(np.arange(60) % 6 == 0, 0, np.arange(60))
    probed = prefix_tree_join.linked_groups(sets, family, family != 0)
    same = lambda g: g[:, None] == g[None, :]
    joined = (np.arange(60)[:, None] % 6 == 0) & (np.arange(60)[None, :] % 6 == 0)
    assert (same(probed) == (same(whole) | joined)).all()


def test_repeated_strings(docs, texts, nothing):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        body = (text or "").encode()
        strings = [body[k : k + 50] for k in range(len(body) - 49)]
        gone = bytearray(len(body))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        expected[i] = (len(body), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept)
    found = by_id(substring_dedup.without_repeated_strings(docs, keep_text=True))
    assert {i: (*r[1:5], bytes(r["kept"])) for i, r in found.items()} == expected
    assert substring_dedup.without_repeated_strings(nothing).count() == 0


def test_packing_is_a_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_sequences(docs.dropDuplicates(["doc_id"]), path, window=256, keep_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [t for r in pieces for t in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    assert packing.packed_sequences(nothing, path).count() == 0


def test_packing_places_by_least_squares():
    """Every placement against the sum of squares of each outcome, written out."""
    pick, window = random.Random(3), 64
    packer, step, ruled, total = packing.Packer(window), 64 // packing.LEVELS, 0, 0

    def squares(fills):
        return sum(n * n for n in Counter(f // step for f in fills if f < window).values())

    for doc in range(3000):
        size = pick.choice([1, 3, 40, 40, pick.randrange(1, window)])
        fills = [fill for sequences in packer.open for fill, _ in sequences]
        newest = {level: sequences[-1][0] for level, sequences in enumerate(packer.open) if sequences}
        costs = {None: squares([*fills, size])}
        for level, fill in newest.items():
            others = fills.copy()
            others.remove(fill)
            over = fill + size - window
            # a cut end counts as a sequence of its own, apart from what its own level loses
            costs[level] = squares([*others, fill + size]) if over <= 0 else (
                squares(others) + 2 * packer.count[over // step] + 1 + packing.CUT_COST)
        assert costs[packer.place(size)] == min(costs.values())
        assert packer.count == [len(sequences) for sequences in packer.open]
        ruled += sum(len(p[2]) for sequence in packer.add(doc, np.zeros(size, np.uint32)) for p in sequence)
        total += size
    left = sum(len(p[2]) for sequence in packer.close() for p in sequence)
    assert ruled + left == total and left < 0.02 * total


def test_repeated_documents_are_packed_each_time(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed_sequences(docs, path, window=256).collect()
    counted = Counter()
    for r in rows:
        counted[r["doc_id"]] += r["length"] / r["doc_tokens"]
    assert all(n == pytest.approx(2 if i == 3 else 1) for i, n in counted.items()) and len(counted) == docs.count() - 1


def test_quality_statistics(spark, docs, texts, nothing):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in texts] + [(None, 1)], "doc_id long, quality int")
    found = by_id(quality_rules.judged_documents(docs, labels))
    for i, text in texts.items():
        w, seen, dup = WORD.findall(text or ""), set(), 0
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert found[i][1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(again), failed)
        assert not (failed and found[i]["kept"])
    assert quality_rules.judged_documents(nothing, labels.limit(0)).count() == 0


def test_binomial_bound_is_exact():
    k = quality_rules.most_rejections(1000, 0.01, 0.05)
    tail = lambda k: sum(math.comb(1000, j) * 0.01**j * 0.99 ** (1000 - j) for j in range(k + 1))
    assert tail(k) <= 0.05 < tail(k + 1) and quality_rules.most_rejections(10, 0.01, 0.05) == -1


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = {1: "Mail bo.li@x-y.example.com or a@b, +1 (212) 555-0123 now", 2: "10.0.0.255; 1.2.3.256; 4111 1111 1111 1111; 4111111111111112", 3: None, 4: ""}
    texts |= {10 + i: f"{w} Zorblat met zed@mail.example.org {w} {w}e" for i, w in enumerate(["red", "blue", "green", "pink"])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(personal_data.personal_data(docs, keep_text=True))
    assert found[1]["spans"] == "email:5:26,phone:35:52"
    assert found[2]["spans"] == "ip:0:10,card:23:42" and found[2]["n_card"] == 1
    assert (found[3]["spans"], found[3]["text"], found[4]["text"]) == ("", None, "")
    assert found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert "term:4:11" in found[10]["spans"] and "Zorblat" not in found[10]["text"] and "[email]" in found[10]["text"]


def test_disclosing_words_are_found_once_and_everywhere(spark):
    # made-up names and addresses
    texts = {i: f"{w} Zorblat met zed@mail.example.org {w} today" for i, w in enumerate(["red", "blue", "green", "pink"])}
    texts |= {5: "nobody saw Zorblat leave", 6: "today Quibblor wrote from qui@mail.example.org today", 7: "today nobody met and nobody wrote from there", 8: None}
    texts |= {10 + i: "today nobody met or wrote from here" for i in range(9)}
    found = by_id(personal_data.personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), keep_text=True))
    assert found[5]["spans"] == "term:11:18" and "Zorblat" not in found[5]["text"]
    assert found[6]["spans"] == "email:26:46,term:6:14"
    assert found[7]["spans"] == "" and found[7]["text"] == texts[7]


def test_words_are_removed_on_firm_evidence_only(spark):
    # made-up names and addresses: one name stands beside its address once, the other in many places
    pick = np.random.default_rng(3)
    plain = lambda: " ".join(pick.choice(["today", "nobody", "met", "wrote", "here", "there"], 6))
    texts = [f"{plain()} Zorblat zed@mail.example.org {plain()}" for _ in range(12)] + [f"{plain()} Quibblor qui@mail.example.org {plain()}"] + [plain() for _ in range(60)]
    found = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_text=True))
    assert "Zorblat" not in found[0]["text"] and "[term]" not in found[0]["text"]
    assert "[term] [email]" in found[12]["text"]


def test_weights_learn_from_all_packs(spark, monkeypatch):
    """However many packs the texts fill, every training token counts."""
    seen = []
    fit = interpolation.fit_weights
    monkeypatch.setattr(interpolation, "fit_weights", lambda e, b, n: seen.append(n.sum()) or fit(e, b, n))
    monkeypatch.setattr(packs, "BLOCK_BYTES", 500)
    docs = spark.createDataFrame([(i, f"a b{i % 7} a c{i % 3}") for i in range(900)], "doc_id long, text string")
    interpolation.interpolated_scores(docs, F.col("doc_id") % 3 != 0).count()
    assert seen == [5 * 600]


def test_counts_survive_packing():
    for values in ([], [0, 1], [254, 255, 256], [1, 70_000, 3, 255], [2**40, 5]):
        assert exchange.wide(exchange.small(np.array(values, np.int64))).tolist() == values


def test_language_model_score_is_a_mixture_of_bigram_unigram_and_uniform(docs, texts, monkeypatch):
    """Every token's chance comes from plain counts and the weights of its predecessor's bucket."""
    tables = []
    fit = interpolation.fit_weights
    monkeypatch.setattr(interpolation, "fit_weights", lambda *a: tables.append(fit(*a)) or tables[-1])
    found = by_id(interpolation.interpolated_scores(docs, crc_part("doc_id", 10) != 0))
    single, pairs = Counter(), Counter()
    for i in [*texts, 3]:
        if zlib.crc32(str(i).encode()) % 10:
            tokens = [*words(texts[i]), ">"]
            single.update(tokens)
            pairs.update(zip([">", *tokens], tokens))
    total, size = sum(single.values()), len(single) + 1
    (weights,) = tables
    for i, text in texts.items():
        tokens, score = [*words(text), ">"], 0.0
        for before, token in zip([">", *tokens], tokens):
            seen = single[before]
            a, b, c = weights[seen.bit_length()]
            score += math.log10(a * min(pairs[before, token], seen) / max(seen, 1) + b * single[token] / total + c / size)
        assert math.isclose(found[i]["score"], score, rel_tol=1e-9)
