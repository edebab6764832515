"""Each corpus operator against a plain model, on small made-up rows with odd cases among them."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscore.llm import (
    embedding_dedup,
    interpolation,
    jaccard,
    line_dedup,
    mixing,
    packing,
    personal_data,
    quality,
    suffix_dedup,
    token_files,
    tokens,
)
from peerscore.llm.tokens import Encoder, token_ids
from tests.llm.personal_data_model import base_spans

ODD_TEXTS = [None, "", " \n\t ", "word", "word", "A bé 日本  x's\r\n\n", "z" * 20_000]


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def corpus(seed=1):
    """Random texts with copies, near copies and a passage that several share."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randrange(1, 400))) for _ in range(60)]
    passage = " ".join(words(rng, 60))
    texts += [f"{' '.join(words(rng, 80))} {passage} {' '.join(words(rng, 30))}" for _ in range(5)]
    for text in texts[:12]:
        near = text.split()
        near[len(near) // 2] = "changed"
        texts += [text, " ".join(near), text.upper()]
    return list(enumerate([*texts, *ODD_TEXTS]))


def tokenizer_json():
    """A byte-level tokenizer with a few merges, built here so that the test needs no file."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("Ġ", "w"), ("o", "r"), ("or", "d"), ("Ġw", "1"), ("2", "3")]
    vocabulary = {t: i for i, t in enumerate([*letters, *(a + b for a, b in merges)])}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|end|>"])
    return tokenizer.to_str()


def test_encoder_equals_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    # A small table, so that pieces leave it and come back.
    monkeypatch.setattr(tokens, "CACHE_PIECES", 50)
    encoder, plain = Encoder(tokenizer_json(), end_id=2), Tokenizer.from_str(tokenizer_json())
    extra = ["word <|end|>word<|end|>", "<|end|", "a \x0b  b", "x\xa0  y  ", "\n\n  x's  ’s  ,;word. 12ab", "áb даword", "é日 x"]
    for _, text in [*corpus(), *enumerate(extra)]:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == [*want, 2]


@pytest.mark.parametrize("rows", [corpus(), [(None, "a b"), (None, "a b"), (3, None)], []])
def test_token_files_and_packing(spark, documents, tmp_path, rows):
    (tmp_path / "t.json").write_text(tokenizer_json())
    encoder = Encoder(tokenizer_json(), 2)
    table = documents(rows).withColumn("length", F.lit(5))
    ids = token_ids(spark, F.col("text"), str(tmp_path / "t.json"), as_list=True)
    token_files.write_token_files(table, ids, str(tmp_path / "tokens"))
    written = token_files.token_starts(spark.read.parquet(str(tmp_path / "tokens"))).orderBy("start").collect()
    want = Counter((i, tuple(np.frombuffer(encoder.ids(t), "<u4").tolist())) for i, t in rows)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in written) == want
    assert [r["start"] for r in written] == np.cumsum([0, *(r["n_tokens"] for r in written)])[:-1].tolist()
    assert [r["doc_id"] or 0 for r in written] == sorted(i or 0 for i, _ in rows)

    packed = packing.pack_documents(table, token_ids(spark, F.col("text"), str(tmp_path / "t.json")), 64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        texts[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == 64 or r["piece"] == 0
    if rows and rows[0][0] is not None:
        assert {(i, tuple(t)) for i, t in texts.items()} == set(want)
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places)])[:-1].tolist()
        assert sum(p[1] for p in places) <= 64


def test_sequences_are_filled_as_far_as_possible():
    assert packing.fullest({7: 2, 5: 3, 2: 1}, 16) == {7: 2, 2: 1}
    assert packing.fullest({6: 3}, 5) == {}
    assert sum(n for n, _ in packing.plan_sequences({6: 10, 4: 10}, 10)) == 10


def test_jaccard_groups_equal_brute_force(documents):
    rows = corpus()
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 80:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = jaccard.jaccard_components(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard.keep_one_of_each_group(documents([*rows, rows[0]])).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group.values()))
    assert jaccard.jaccard_components(documents([])).count() == 0


def test_rows_without_an_own_id_are_kept_by_their_text(documents):
    rng = random.Random(11)
    texts = [" ".join(words(rng, 100)) for _ in range(5)]
    near = lambda k: texts[k] + " more"
    rows = [(1, texts[0]), (None, near(0)), (None, texts[1]), (None, texts[2]), (None, near(2)), (None, None)]
    rows += [(7, near(0)), (7, texts[3]), (8, texts[4])]
    kept = [(r["doc_id"], r["text"]) for r in jaccard.keep_one_of_each_group(documents(rows)).collect()]
    assert len(kept) == 6 and len({texts[2], near(2)} & {t for _, t in kept}) == 1
    assert {(1, texts[0]), (None, texts[1]), (None, None), (7, texts[3]), (8, texts[4])} < set(kept)


def test_repeated_lines_go_and_unique_ones_stay(documents):
    rng = random.Random(3)
    line = lambda: " ".join(words(rng, 6))
    shared = [line() for _ in range(30)]
    rows = [(i, "\n".join([line(), line(), *shared, line()])) for i in range(8)]
    rows += [(20, rows[0][1]), (21, None), (22, ""), (23, "one\n\n\n"), (23, "one\n\n\n")]
    found = line_dedup.remove_repeated_lines(documents(rows).withColumn("n_removed", F.lit("x"))).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[0] == rows[0][1] and texts[20] == "" and texts[21] is None and texts[22] == ""
    assert len(found) == len(rows) and texts[23] == "one\n\n\n"
    left = Counter(x for t in texts.values() for x in (t or "").split("\n"))
    assert all(left[x] for _, t in rows for x in (t or "").split("\n"))
    assert all(left[x] == 1 for x in shared)
    assert line_dedup.remove_repeated_lines(documents([])).count() == 0


def test_short_runs_of_repeated_lines_go(documents):
    rng = random.Random(12)
    run = {n: [f"run {n} line {k}" for k in range(n)] for n in (2, 3, 4, 5)}
    own = lambda i, side: [f"{side} {i} {k} {rng.random()}" for k in range(rng.randrange(1, 9))]
    rows, want = [], {}
    for i in range(40):
        before, after, shared = own(i, "before"), own(i, "after"), run[2 + i % 4]
        rows.append((i, "\n".join([*before, *shared, "", *after])))
        want[i] = rows[-1][1] if i < 4 else "\n".join([*before, "", *after])
    found = line_dedup.remove_repeated_lines(documents(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 0 if i < 4 else 2 + i % 4 for i in range(40)}


def test_repeated_passages_equal_brute_force(documents):
    rows = corpus()
    split = {i: (t or "").split() for i, t in rows}
    runs = Counter(tuple(w[k : k + 50]) for w in split.values() for k in range(len(w) - 49))
    want, found = defaultdict(set), defaultdict(set)
    for i, w in split.items():
        for k in range(len(w) - 49):
            if runs[tuple(w[k : k + 50])] > 1:
                want[i].update(range(k, k + 50))
    for r in suffix_dedup.repeated_passages(documents(rows)).collect():
        found[r["doc_id"]].update(range(r["start_word"], r["end_word"]))
    assert found == want
    assert suffix_dedup.repeated_passages(documents([])).count() == 0


def test_passages_around_a_frequent_text(documents):
    rng = random.Random(8)
    frequent = words(rng, 40)
    around = lambda before, after: " ".join([*words(rng, before), *frequent, *words(rng, after)])
    rows = [(i, around(30, 30)) for i in range(150)]
    for i in range(20):
        before = words(rng, 10)
        rows += [(1000 + 2 * i + k, " ".join([*words(rng, 20), *before, *frequent, *words(rng, 20)])) for k in (0, 1)]
    found = suffix_dedup.repeated_passages(documents(rows)).collect()
    assert sorted((r["doc_id"], r["start_word"], r["end_word"]) for r in found) == [(1000 + i, 20, 70) for i in range(40)]

    passage = words(rng, 55)
    rows = [(i, " ".join([*[f"a{i}"] * 30, *passage, *[f"b{i}"] * 30])) for i in range(300)]
    found = suffix_dedup.repeated_passages(documents(rows)).collect()
    assert {(r["start_word"], r["end_word"]) for r in found} == {(30, 85)}
    assert len(found) == 300 and sum(not r["copy"] for r in found) == 1


def test_passages_stay_somewhere_without_their_copies(documents):
    rng = random.Random(9)
    rows = []
    for i in range(0, 60, 3):
        passage = words(rng, 100)
        rows += [(i + k, " ".join(part)) for k, part in enumerate((passage[:60], passage, passage[40:]))]
    rows += [(100, " ".join(["again"] * 120))]
    split = {i: t.split() for i, t in rows}
    left = {i: list(w) for i, w in split.items()}
    for r in suffix_dedup.repeated_passages(documents(rows)).collect():
        if r["copy"]:
            left[r["doc_id"]][r["start_word"] : r["end_word"]] = [None] * (r["end_word"] - r["start_word"])
    runs = lambda texts: Counter(tuple(w[k : k + 50]) for w in texts.values() for k in range(len(w) - 49) if None not in w[k : k + 50])
    kept = runs(left)
    assert {kept[run] for run, n in runs(split).items() if n > 1} == {1}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, base[:5], base[:5] * 1e-30])
    rows = [(i, [float(v) for v in r], i % 2) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    group = np.arange(len(x))
    for _ in x:
        group = np.where(linked, group, len(x)).min(axis=1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(table, centres=6).collect()}
    for i in range(len(x)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum() - 1, group[i])
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in [*range(100, 106), 200])
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_personal_data_equals_model(documents):
    rng = random.Random(2)
    # Invented numbers and addresses.
    parts = ["a@b.c", "_d@e.f", "@", "..", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", " ", "-", "+"]
    parts += ["+1 (555) 555-1234", "9", "12", "é", "x", "\x01", "%", "iban GB82WEST12345698765432", "ssn 123-45-6789"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(12)))) for i in range(400)]
    rows += [(900, "a." * 30_000 + "@" + "b." * 30_000 + "c 1" + " 1" * 30_000), (901, None), (902, "a@b.cd " * 900)]
    found = personal_data.find_personal_data(documents(rows)).collect()
    spans = {r["doc_id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"]] for r in found}
    for i, text in rows:
        assert [s for s in spans[i] if s.split(":")[0] in personal_data.BASE_KINDS] == base_spans(text)
    account = "account GB82WEST12345698765432"
    found = personal_data.find_personal_data(documents([(1, account), (2, account[:-1] + "3"), (3, "123-45-6789")])).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found} == {1: ["iban"], 2: [], 3: []}


def test_numbers_next_to_others_are_found(documents):
    # Invented numbers and a published example account.
    account = "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX"
    many = "ssn 123-45-6789, 987-65-4321, 111-22-3333 " * 100
    rows = [(1, account), (2, "SSN 123-45-6789, 987-65-4321"), (3, many)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1]] == [("iban", 5, 32)]
    assert [(s["kind"], s["start"]) for s in found[2]] == [("ssn", 4), ("ssn", 17)]
    assert len(found[3]) == 300


def test_quality_measures_and_verdict(documents):
    rng = random.Random(4)
    syllables = ["ta", "re", "mi", "lo", "son", "per"]
    clean = lambda: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(100))
    noise = " ".join("".join(rng.choices("qxzjkw#", k=6)) for _ in range(100))
    rows = [(i, clean()) for i in range(60)]
    rows += [(100, noise), (101, "a b\na b\n\n#|"), (102, None), (103, "one two three four five six seven eight " * 9)]
    found = {r["doc_id"]: r for r in quality.assess(documents(rows)).collect()}
    assert all(found[i]["kept"] for i in range(60))
    assert not any(found[i]["kept"] for i in (100, 101, 102, 103)) and not found[100]["base_failed"]
    r = found[101]
    assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [5, 6, 2, 1, 0]
    assert found[103]["n_repeat_words"] == 72
    assert quality.assess(documents([])).count() == 0


def test_an_empty_text_fails_the_quality_rules(documents):
    found = {r["doc_id"]: r for r in quality.assess(documents([(1, ""), (2, None), (3, "one two")])).collect()}
    assert [(found[i]["n_words"], found[i]["base_failed"], found[i]["kept"]) for i in (1, 2, 3)] == [
        (0, True, False),
        (0, True, False),
        (2, True, False),
    ]


def test_the_language_model_tells_letters_of_all_scripts_apart(documents):
    letters = [chr(c) for c in [*range(0xC0, 0x250), *range(0x400, 0x460)]]
    counts = quality.count_fourgrams(documents([(i, c * 2) for i, c in enumerate(letters)]).select("text"))
    assert counts.count() == len(letters)
    assert {r["n"] for r in counts.collect()} == {1}


def test_texts_with_stray_symbols_are_rejected(documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["ta", "re", "mi", "lo", "son", "per"], k=3))
    rows = [(i, " ".join(word() for _ in range(100))) for i in range(200)]
    # Deliberately corrupted, made up for this test: a symbol after every fourth word.
    rows += [(1000 + i, " ".join(word() + "#" * (k % 4 == 0) for k in range(100))) for i in range(5)]
    kept = {r["doc_id"] for r in quality.assess(documents(rows)).where("kept").collect()}
    assert kept == set(range(200))


def test_mixing_meets_targets(documents):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randrange(30)), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    table = documents([*rows, rows[1]]).withColumn("size", mixing.word_count(F.col("text")))
    found = mixing.mix(table, ["doc_id", "source", "size"]).collect()
    again = mixing.mix(table.repartition(5), ["doc_id", "source", "size"]).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in found) == sorted((r["doc_id"], r["copies"]) for r in again)
    assert len(found) == len(rows) + 1 and max(r["copies"] for r in found) <= 2
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in found))
    assert mixing.mix(table.limit(0), ["doc_id"]).count() == 0


def test_interpolated_scores(documents):
    rows = corpus()
    table = documents(rows)
    found = interpolation.score_documents(table, F.col("doc_id") % 7 == 2).collect()
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in split.items() if i % 7 != 2 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for r in found:
        ws = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws))
    held = [r for r in found if r["held_out"]]
    assert len(found) == len(rows) and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert interpolation.score_documents(documents([]), F.lit(False)).count() == 0


def test_held_out_texts_do_not_change_the_model(documents):
    rows = corpus()
    other = [(i, "something else entirely" if i % 7 == 2 and i > 2 else t) for i, t in rows]
    scores = []
    for some in (rows, other):
        found = interpolation.score_documents(documents(some), F.col("doc_id") % 7 == 2).collect()
        scores.append({r["doc_id"]: r["score"] for r in found if r["doc_id"] % 7 != 2 or r["doc_id"] == 2})
    assert scores[0] == pytest.approx(scores[1])


def test_cells_of_linked_sets_leave_a_reason_to_compare_them():
    rng = np.random.default_rng(5)
    for n in [1, 2, 3, 4, 5, 8, 9, 13, 30, 64, 100, 127, 500]:
        for _ in range(40):
            new = int(rng.integers(0, n // 4 + 1))
            gone = int(rng.integers(0, n // 5 + 1))
            pool = np.unique(rng.integers(0, 1 << 63, n + new, dtype=np.uint64))
            a, b = pool[rng.permutation(len(pool))[:n]], pool[rng.permutation(len(pool))[gone:]]
            common = len(np.intersect1d(a, b))
            if common * 100 < (len(a) + len(b) - common) * 80:
                continue
            offers = []
            for x in (np.sort(a), np.sort(b)):
                size = np.array([len(x)])
                bands = {int(len(x)).bit_length() - 1, max(1, len(x) * 5 // 4).bit_length() - 1}
                level = x % np.uint64(3)
                found = [jaccard.offered_cells(np.zeros(len(x), int), x, level, size, np.array([k])) for k in bands]
                offers.append({int(k): int(e) for _, keys, excess in found for k, e in zip(keys, excess, strict=True)})
            assert any(offers[0][k] + offers[1][k] <= 0 for k in offers[0].keys() & offers[1].keys())


def test_texts_that_share_a_frequent_passage_are_no_candidates(documents, monkeypatch):
    # Made-up texts: each joins three of twelve long passages, so all are put together from frequent parts.
    passages = [" ".join(f"p{p}w{w}" for w in range(40)) for p in range(12)]
    chosen = random.Random(5)
    texts = [" ".join(chosen.sample(passages, 3)) for _ in range(90)]
    checked, linked = [], jaccard._linked

    def counted(pairs, *others):
        checked.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(jaccard, "_linked", counted)
    found = jaccard.jaccard_components(documents(list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    assert checked[1] < len(texts)
