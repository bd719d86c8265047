"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, documents, letter_words, prose, space_words

from linkrank.llm import decontamination, fluency, host_rules, licenses, near_duplicates, packing, sharding, words


@pytest.mark.parametrize("separators, split", [(words.SPACE_WORDS, space_words), (words.LETTER_WORDS, letter_words)])
def test_word_hashes_match_words(separators, split):
    texts = [*ODD_TEXTS, "Ab aB\nab", "end", prose(1, 30_000)]
    hashes, first = words.hash_words(pa.array(texts), separators)
    expected = [split(text) for text in texts]
    assert np.diff(first).tolist() == [len(w) for w in expected]
    named = {}
    for word, value in zip([w for text in expected for w in text], hashes.tolist()):
        assert named.setdefault(word, value) == value
    assert len(set(named.values())) == len(named)


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        w = space_words(text)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def test_near_duplicates_match_all_pairs(spark):
    base = prose(3, 200).split()
    edited = [" ".join(["changed" if (i + k) % 97 == 0 else w for i, w in enumerate(base)]) for k in range(12)]
    partly = [" ".join(base[: 120 + 10 * k]) for k in range(8)]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *edited, *partly, " ".join(base), " ".join(base).upper().replace("É", "é"), *[prose(k, 60) for k in range(10)]]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    expected = brute_components(texts, 4, 80)
    assert [(r.n_shingles, r.component_id) for r in rows] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_passage_in_otherwise_different_texts_links_only_near_copies(spark):
    passage = prose(11, 70)
    own = [prose(100 + k, 28, 4000) for k in range(90)]
    texts = [f"{passage} {text}" for text in own] + [f"{passage} {text} ending {k}" for k, text in enumerate(own[:30])]
    rows = near_duplicates.near_duplicate_components(documents(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_components(texts, 4, 80)
    assert len({r.component_id for r in rows}) == 90


def test_copies_near_the_threshold_join_before_pairs_are_formed(spark, monkeypatch):
    rng, base, texts, compared = random.Random(5), prose(21, 146, 4000).split(), [], []
    for k in range(600):
        at = rng.sample(range(len(base)), rng.choice([1, 2, 2, 3, 3, 4]))
        texts.append(" ".join(f"own{k}x{i}" if i in at else w for i, w in enumerate(base)))
    likely = near_duplicates._likely

    def counted(pairs, *others):
        compared.append(pairs.count())
        return likely(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_likely", counted)
    rows = near_duplicates.near_duplicate_components(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_components(texts, 5, 80)
    assert sum(compared) < math.comb(len(texts), 2) / 5


def test_fewest_matches_rarely_drop_a_link():
    for step, least in enumerate(near_duplicates.fewest_matches(80, 1e-6), 1):
        n = step * near_duplicates.STEP
        assert sum(math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(least)) < 1e-5


def brute_hits(texts, items, window):
    windows = collections.defaultdict(set)
    for item, text in items:
        w = letter_words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[k : k + window])].add(str(item))
    found = []
    for text in texts:
        w = letter_words(text)
        hit, names = [0] * len(w), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if same := windows.get(tuple(w[k : k + size])):
                    names |= same
                    hit[k : k + size] = [1] * size
        found.append((len(w), sum(hit), sorted(names)))
    return found


def test_benchmark_passages_match_brute_force_and_go(spark):
    items = [(0, prose(5, 30)), (1, "Only, three WORDS"), (2, None), (3, "..."), (10, prose(5, 30)), (4, "a a a a a a a a a a a a")]
    passage = prose(5, 30)
    texts = [*ODD_TEXTS, f"start {passage} end", "only three only three words words", passage[:80], "a " * 30, prose(9, 50)]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == brute_hits(texts, items, 10)
    clean = decontamination.remove_passages(docs, benchmark)
    assert clean.schema == docs.schema and clean.count() == len(texts)
    left = [r.text for r in clean.orderBy("doc_id").collect()]
    assert all(hits == 0 for _, hits, _ in brute_hits(left, items, 10))
    assert left[: len(ODD_TEXTS)] == ODD_TEXTS and left[-1] == texts[-1]


def test_fluency_matches_direct_counts(spark):
    texts = [*ODD_TEXTS, *[prose(k, 80, 20) for k in range(6)], prose(1, 80, 20)]
    split = [space_words(text) for text in texts]
    counts = collections.Counter(tuple(w[i : i + n]) for w in split for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(map(len, split))

    def score(w):
        log = 0.0
        for i in range(len(w)):
            factor = 1.0
            for n in range(min(3, i + 1), 0, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                if n == 1 or counts[gram] >= 2:
                    log += math.log(factor * counts[gram] / (total if n == 1 else counts[gram[:-1]]))
                    break
                factor *= 0.4
        return log

    rows = fluency.score_documents(documents(spark, texts).repartition(3)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [len(w) for w in split]
    assert [r.log_score for r in rows] == pytest.approx([score(w) for w in split])


def test_host_rules_match_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c a b c\n\na b\na b\n#x", prose(2, 90), prose(2, 300, 6)]

    def measures(text):
        w = [x for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        seen = collections.Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        hit = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t")]
        return len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(hit)

    rows = host_rules.judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [measures(text) for text in texts]
    assert all(not r.kept for r in rows if r.base_failed)


def test_bad_host_takes_its_documents_along(spark):
    good, bad = prose(1, 100), "too short"
    rows = [(k, good if k % 10 == 0 or k >= 200 else bad, "bad" if k < 200 else f"good{k % 5}") for k in range(400)]
    kept = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert {r.doc_id for r in kept.collect()} == set(range(200, 400))


def phrases(parsed):
    """Texts that a parsed expression matches: every alternative, and each repeat the fewest times and once more."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [chr(value)]
        elif kind == "IN":
            parts = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value]
        elif kind == "BRANCH":
            parts = [text for branch in value[1] for text in phrases(branch)]
        elif kind == "SUBPATTERN":
            parts = phrases(value[3])
        elif kind == "MAX_REPEAT":
            least, _, inner = value
            parts = [text * n for text in phrases(inner) for n in {least, least + 1 if least == 0 else 1}]
        else:
            assert kind == "ASSERT_NOT", kind
            continue
        found = [a + b for a in found for b in dict.fromkeys(parts)]
    return found


def test_every_wording_of_every_license_rule_is_found():
    for rule in licenses.rules():
        for text in phrases(re._parser.parse(rule.pattern.pattern)):
            assert rule.keyword in text and rule.pattern.fullmatch(text), (rule, text)
    for text, label in [
        ("It may not be copied.", "no-reproduction"),
        ("unauthorized copying is prohibited", "no-reproduction"),
        ("the creativeml open rail-m", "openrail"),
    ]:
        assert label in {notice[0] for notice in licenses.find_notices(text.lower())}, text


@pytest.mark.parametrize(
    "label, text",
    [
        ("cecill-2.1", "Ce logiciel est régi par la licence CeCILL v2.1"),
        ("cecill-b", "under the CeCILL-B license"),
        ("lppl-1.3", "the LaTeX Project Public License, version 1.3c"),
        ("w3c", "W3C Software Notice and License"),
        ("apsl-2.0", "Apple Public Source License Version 2.0"),
        ("zpl-2.1", "Zope Public License, Version 2.1"),
        ("upl-1.0", "The Universal Permissive License (UPL)"),
        ("llama", "Llama 3.1 Community License Agreement"),
        ("cern-ohl-s", "SPDX: CERN-OHL-S-2.0"),
        ("ogl-uk-3.0", "Open Government Licence v3.0"),
        ("copyright", "Copyright © 2024 Example"),
        ("alle-rechte", "© Beispiel GmbH. Alle Rechte vorbehalten."),
        ("copyright-de", "Dieser Text ist urheberrechtlich geschützt."),
        ("no-reproduction", "Nachdruck, auch auszugsweise, verboten"),
        ("licensed-de", "steht unter der MIT-Lizenz"),
        ("tous-droits", "Tous droits réservés."),
        ("tous-droits", "TOUS DROITS RÉSERVÉS"),
        ("copyright-fr", "protégé par le droit d'auteur"),
        ("no-reproduction", "Toute reproduction, même partielle, est interdite."),
        ("etalab-2.0", "Licence Ouverte / Etalab, version 2.0"),
        ("todos-derechos", "Todos los derechos reservados."),
        ("no-reproduction", "Queda prohibida la reproducción total o parcial"),
        ("licensed-es", "publicado bajo una licencia libre"),
    ],
)
def test_license_families_and_languages(label, text):
    (lower,) = pc.ascii_lower(pa.array([text])).to_pylist()
    assert label in {notice[0] for notice in licenses.find_notices(lower)}


def test_license_notices(spark):
    text = "CC-by, and: This work is licensed under the GNU General Public License, version 3. All rights\nreserved. cc by"
    rows = licenses.scan_licenses(documents(spark, [*ODD_TEXTS, text])).orderBy("doc_id").collect()
    assert all(r.notices == [] for r in rows[:-1])
    assert [(n.label, n.begin) for n in rows[-1].notices if n.base] == [("cc-by", 0), ("gpl", 10), ("reserved", 15), ("cc-by", 18)]
    labels = {n.label for n in rows[-1].notices}
    assert "gpl-3.0" in labels and "gpl-2.0" not in labels


def test_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, prose(4, 3000), "It's <|endoftext|> Don't—stop… 12a3 K", "ＡＢ é ̸≮"]
    with open(path, encoding="utf-8") as file:
        description = file.read()
    assert json.loads(description)["model"]
    rows = packing.pack_documents(documents(spark, texts), description).collect()
    tokenizer, sequences, parts = Tokenizer.from_file(path), collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, bytes(r.ids)))
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        joined = b"".join(piece for _, piece in sorted(parts[k]))
        assert zlib.crc32(joined) == zlib.crc32(ids.tobytes()), text
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_shards_fit_and_split_only_when_full(spark):
    texts = [*ODD_TEXTS, *[prose(k, 40) for k in range(150)]]
    docs = documents(spark, texts).union(documents(spark, ["copy " * 20] * 1).crossJoin(spark.range(300)).drop("id"))
    limit, shards = 3000, collections.defaultdict(list)
    for r in sharding.assign_shards(docs, limit).collect():
        shards[r.shard, r.page].append(r.n_bytes)
    assert sum(map(len, shards.values())) == docs.count()
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in shards.values())
    totals = collections.Counter()
    for (bits, _), sizes in shards.items():
        for k in range(len(bits) + 1):
            totals[bits[:k]] += sum(sizes)
    assert all(not bits or totals[bits[:-1]] > limit for bits, _ in shards)


def test_written_shards_keep_columns_with_clashing_names(spark, tmp_path):
    docs = documents(spark, [*ODD_TEXTS, *[prose(k, 40) for k in range(30)]])
    named = docs.selectExpr("*", "doc_id AS page", "'own' AS Shard", "1 AS n_bytes", "map('a', doc_id) AS extra")
    sharding.write_shards(named, str(tmp_path / "shards"), 3000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert set(back.columns) == {*named.columns, "n_bytes_", "shard_", "page_"}
    rows = lambda table: sorted((r.doc_id, r.text, r.page, r.Shard, r.n_bytes, r.extra) for r in table.fillna("-", "text").collect())
    assert rows(back) == rows(named)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).where(F.lit(False))
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        description = file.read()
    for result in (
        near_duplicates.near_duplicate_components(none),
        decontamination.find_passages(none, benchmark),
        fluency.score_documents(none),
        host_rules.judge_documents(none),
        licenses.scan_licenses(none),
        packing.pack_documents(none, description),
        sharding.assign_shards(none),
    ):
        assert result.count() == 0


def test_item_checksum_is_of_sorted_ids(spark, sf_small):
    for r in decontamination.benchmark_hits(spark, sf_small).where("n_items = 0").limit(3).collect():
        assert r.items_sha256 == hashlib.sha256(b"").hexdigest() and not r.contaminated
