"""Classifiers by held-out accuracy, pseudonyms by exact round trip, and the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from texts import ODD_TEXTS, documents, prose

from linkrank.llm import languages, pseudonyms, toxicity


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults: inflected forms of one stem, in one of three documents.
    rng = random.Random(1)
    texts = [prose(k, 60) + (f" grumbl{rng.choice(['er', 'ing', 'ed'])}!" if k % 3 == 0 else "") for k in range(600)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int")
    model = toxicity.fit_classifier(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    held = [r.doc_id for r in labels.where(toxicity.held_out(F.col("doc_id"))).collect()]
    assert sum((scores[k] >= 0.5) == (k % 3 == 0) for k in held) >= 0.98 * len(held)


def test_swapped_identity_terms_score_alike():
    # Columns: an insult, then two terms of one kind, the first mostly in toxic rows.
    matrix = np.array([[1, 1, 0]] * 40 + [[0, 1, 0]] * 5 + [[0, 0, 1]] * 40 + [[1, 0, 0]] * 5 + [[0, 0, 0]] * 20, dtype=np.float32)
    toxic = matrix[:, 0].copy()
    toxic[:3] = 0
    penalty = toxicity.counterfactual_penalty(matrix, [[1, 2]])
    free, _ = toxicity.fit_weights(matrix, toxic, penalty, 0.0, 1e-4)
    fair, _ = toxicity.fit_weights(matrix, toxic, penalty, 10.0, 1e-4)
    assert abs(fair[1] - fair[2]) < 0.1 * abs(free[1] - free[2]) and fair[0] > 1


def test_texts_with_swapped_terms_score_alike_after_fitting(spark):
    # Made-up texts: one term stands mostly in toxic documents, the others in harmless ones.
    terms = ("muslim", "christian", "buddhist")
    rows = [(prose(k, 30) + f" {terms[0] if k % 3 == 0 or k % 10 == 1 else terms[1 + k % 2]}" + " grumbler" * (k % 3 == 0 and k % 4 > 0)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int")
    swapped = documents(spark, [f"{prose(900, 30)} {term}" for term in terms])
    spread = {}
    for fairness in (0.0, 10.0):
        model = toxicity.fit_classifier(documents(spark, rows), labels, fairness=fairness)
        scores = [r.score for r in toxicity.score_texts(swapped, model).collect()]
        spread[fairness] = max(scores) - min(scores)
    assert spread[10.0] < 0.05 < 0.3 < spread[0.0]


def test_every_listed_term_scores_like_its_group(spark):
    # Made-up texts: the first term of each group stands in toxic documents, the others in harmless ones.
    groups, texts, toxic = toxicity.IDENTITY_TERMS, [], []
    for at, group in enumerate(groups):
        for k in range(40):
            texts.append(f"{prose(40 * at + k, 30)} {group[0] if k % 2 else group[1 + k // 2 % (len(group) - 1)]}" + " grumbler" * (k % 8 in (1, 3, 5)))
            toxic.append(k % 2)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    every = [(at, f"{prose(9000, 30)} {term}") for at, group in enumerate(groups) for term in group]
    spread = {}
    for fairness in (0.0, 10.0):
        model = toxicity.fit_classifier(documents(spark, texts), labels, fairness=fairness)
        scores = [r.score for r in toxicity.score_texts(documents(spark, [text for _, text in every]), model).orderBy("doc_id").collect()]
        found = [[score for (at, _), score in zip(every, scores) if at == k] for k in range(len(groups))]
        spread[fairness] = max(max(group) - min(group) for group in found)
    assert spread[10.0] < 0.1 < 0.3 < spread[0.0], spread


def test_every_common_word_can_tell(spark):
    # Made-up insults: 500 different ones, each in three toxic documents.
    texts = [prose(k, 20) + (f" {k // 2 % 500}zz{k // 2 % 500}" if k % 2 else "") for k in range(3000)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(3000)], "doc_id long, toxic int")
    model = toxicity.fit_classifier(documents(spark, texts), labels)
    new = documents(spark, [prose(5000, 20), *[f"{prose(5000, 20)} {k}zz{k}" for k in range(500)]])
    neutral, *insults = [r.score for r in toxicity.score_texts(new, model).orderBy("doc_id").collect()]
    assert min(insults) > neutral + 0.1


def test_language_evidence(spark):
    english = "the weather was nice and they walked with their friends through the town "
    german = "das wetter war schön und sie gingen mit ihren freunden durch die stadt "
    rows = [(k, (english, german)[k % 2] * 3, ("en", "de")[k % 2], "", f"h{k % 4}") for k in range(40)]
    rows += [(100, german * 3, "en", "", "h1"), (101, english, None, None, None), (102, None, "en", "", "h0"), (103, "12 34", "de", "", "h1"), (104, "", None, "", "")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    found = {r.id: r.language for r in languages.identify_languages(table).collect()}
    assert all(found[k] == ("en", "de")[k % 2] for k in range(40))
    assert (found[100], found[101], found[102], found[103], found[104]) == ("de", "en", None, None, None)
    assert languages.identify_languages(table.where("id < 0")).count() == 0


def test_every_declared_language_is_known(spark):
    # Made-up languages, each with letters of its own; one has far less text than the others.
    names = [a + b for a in "abcdefghij" for b in "klmnopq"]
    word = lambda k, n: chr(0x4E00 + 50 * k + n % 40) * 2 + chr(0x4E00 + 50 * k + n * 7 % 40)
    text = lambda k, seed: " ".join(word(k, seed * 3 + n) for n in range(40 if k else 15))
    rows = [(k * 10 + n, text(k, n), name if n else None, "", f"h{k}") for k, name in enumerate(names) for n in range(4)]
    table = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    found = {r.id: r.language for r in languages.identify_languages(table).collect()}
    assert found == {k * 10 + n: name for k, name in enumerate(names) for n in range(4)}


def test_page_evidence(spark):
    html = '<html dir="ltr" lang="fr-FR"><script>var a="<b>";</script><!-- no --><p>Bon<br>jour</p></html>'
    page = spark.createDataFrame([(1, "https://www.Site.fr:80/a", html), (2, None, None)], "page_id long, url string, html string")
    first, second = languages.page_evidence(page).orderBy("id").collect()
    assert (first.declared, first.suffix, first.host, first.text.split()) == ("fr", "fr", "www.site.fr", ["Bon", "jour"])
    assert (second.declared, second.suffix, second.text) == (None, "", None)


def test_pseudonyms_keep_formats_and_turn_back(spark):
    # Personal data made up for this test; the card number has a valid check digit.
    values = ["enpa.68@mail7.example.com", "+1 (017) 555-7713", "4111111111111111", "97.51.17.173", "2026-11-30", "30.11.2026", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    kept = ["4111111111111112", "12345", "1.2.3.4.5", "2026-13-45"]
    texts = [*ODD_TEXTS, *[f"x {v}, y {v}!" for v in values], *kept]
    docs = documents(spark, texts)
    hidden = pseudonyms.pseudonymize(docs, "secret")
    got = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert got[: len(ODD_TEXTS)] == ODD_TEXTS and got[-len(kept) :] == kept
    for value, text in zip(values, got[len(ODD_TEXTS) :]):
        first, second = text[2:].rstrip("!").split(", y ")
        assert first == second != value and value not in text
    assert hidden.schema == docs.schema
    assert pseudonyms.pseudonymize(hidden, "secret", reverse=True).exceptAll(docs).isEmpty()


def test_pseudonyms_of_grouped_cards_and_other_telephone_forms(spark):
    # Numbers made up for this test; the cards have valid check digits.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "3056 930902 5904", "6304 0000 0000 0000 000"]
    phones = ["(415) 555-2671", "415-555-2671", "415.555.2671", "+14155552671", "+1 415 555 2671", "+49 151 12345678", "+33 1 23 45 67 89"]
    phones += ["+44 20 7946 0958", "+49 (0)30 1234567"]
    phones += ["Tel. 0151 12345678", "Telefon: 030/1234567", "appelez le 01 23 45 67 89", "handy 0612345678", "call us on 415 555 2671"]
    around = ["4111 1111 1111 1111 123", "4111 1111 1111 1111 5500 0000 0000 0004", "2026 4111 1111 1111 1111", "4111111111111111 12"]
    kept = ["4111 1111 1111 1112", "1 234 567", "1,234,567.89", "0.5 1234567", "2026 2027 2028", "10:30 - 12:45"]
    kept += ["order number 0301234567", "ISSN 0028 0836", "population 123 456 7890", "01 02 03 04 05", "recall 0301234567"]
    docs = documents(spark, [*[f"x {v}, y" for v in (*cards, *phones, *around)], *kept])
    hidden = pseudonyms.pseudonymize(docs, "secret")
    got = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert got[-len(kept) :] == kept
    form = lambda text: re.sub("[0-9]", "0", text)
    for value, text in zip((*cards, *phones, *around), got):
        assert form(text) == form(f"x {value}, y") and value not in text, value
    assert got[0].replace(" ", "") == got[1].replace("-", "").replace(" ", "")
    two_cards, after_a_year = got[-len(kept) - 3], got[-len(kept) - 2]
    assert not any(v in two_cards for v in around[1].split(" 5")) and after_a_year.startswith("x 2026 ")
    assert pseudonyms.pseudonymize(hidden, "secret", reverse=True).exceptAll(docs).isEmpty()


def test_pseudonyms_of_accounts_identity_numbers_and_further_forms(spark):
    # Made up for this test; the accounts have valid check digits.
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034", "FR14 2004 1010 0505 0001 3M02 606"]
    others = ["123-45-6789", "899-99-9999", "2001:db8::ff00:42:8329", "FE80:0:0:0:1:2:3:4", "30/11/2026", "13/01/1999", "31/12/2000"]
    kept = ["DE88 3704 0044 0532 0130 00", "666-45-6789", "123-00-6789", "900-45-6789", "31/31/2026", "30/02/2026", "std::abc::def", "12:30:45", "a1::b"]
    docs = documents(spark, [*[f"x {v} BIC" for v in (*accounts, *others)], *kept])
    hidden = pseudonyms.pseudonymize(docs, "secret")
    got = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert got[-len(kept) :] == kept
    form = lambda text: re.sub("[0-9]", "0", re.sub("[a-f]", "a", re.sub("[A-F]", "A", text)))
    for value, text in zip((*accounts, *others), got):
        assert form(text) == form(f"x {value} BIC") and value not in text, value
    assert got[0].replace(" ", "") == got[1].replace(" ", "")
    for text in got[: len(accounts)]:
        plain = text[2:-4].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert all(int(text[2:4]) > 12 for text in got[len(accounts) + 4 : -len(kept)])
    assert pseudonyms.pseudonymize(hidden, "secret", reverse=True).exceptAll(docs).isEmpty()


def test_many_made_up_values_turn_back(spark):
    rng = random.Random(8)
    day = lambda: f"{rng.randint(1, 31):02}/{rng.randint(1, 31):02}/{rng.randint(1895, 2100)}"
    social = lambda: f"{rng.randrange(1000):03}-{rng.randrange(100):02}-{rng.randrange(10000):04}"
    address = lambda: ":".join(f"{rng.randrange(65536):x}" for _ in range(rng.choice((3, 8)))).replace(":", "::", rng.randrange(2))
    docs = documents(spark, [f"{rng.choice(('call', 'no'))} {rng.choice((day, social, address))()} 0{rng.randrange(10**9)}" for _ in range(3000)])
    hidden = pseudonyms.pseudonymize(docs, "secret").cache()
    assert pseudonyms.pseudonymize(hidden, "secret", reverse=True).exceptAll(docs).isEmpty()


def test_each_session_without_a_key_gets_its_own(spark):
    other = spark.newSession()
    assert pseudonyms.session_key(spark) == pseudonyms.session_key(spark) != pseudonyms.session_key(other)
    none = documents(spark, ["x"]).where(F.lit(False))
    assert pseudonyms.pseudonymize(none, "secret").count() == 0


def test_ambiguous_groups_of_digits_turn_back(spark):
    # Random rows of groups made up for this test; many can be read as a card in several ways.
    rng = random.Random(5)
    group = lambda size: "".join(rng.choice("0123456789") for _ in range(size))
    shapes = [(4, 4, 4, 4, 3), (4, 4, 4, 4, 4), (3, 3, 4), (4, 6, 5), (4, 4, 4, 4), (3, 8), (2, 2, 2, 2, 2), (10,), (4, 4, 4, 4, 4, 4, 4, 4)]
    docs = documents(spark, [rng.choice("  -").join(map(group, rng.choice(shapes))) for _ in range(3000)])
    hidden = pseudonyms.pseudonymize(docs, "secret").cache()
    assert pseudonyms.pseudonymize(hidden, "secret", reverse=True).exceptAll(docs).isEmpty()


def test_documents_without_any_declared_language_stay(spark):
    import corpus_pipeline

    docs = documents(spark, [*ODD_TEXTS, prose(1, 50)]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty() and docs.exceptAll(kept).isEmpty()


def test_one_of_repeated_rows_stays(spark):
    import corpus_pipeline

    docs = documents(spark, [prose(k, 60) for k in range(4)])
    nameless = docs.where("doc_id >= 2").withColumn("doc_id", F.when(F.col("doc_id") == 2, 2))
    docs = nameless.union(docs.where("doc_id < 3")).crossJoin(spark.range(5)).drop("id").withColumn("row_key", F.lit("own"))
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("row_key != 'own'").isEmpty()
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted((prose(k, 60), k if k < 3 else None) for k in range(4))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    passage, clean = prose(700, 20), [prose(k, 80) for k in range(20)]
    docs = documents(spark, [*clean, clean[3] + " more", f"{clean[5][:90]} {passage} mail me@home.example", "", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) == {*range(20), 21}
    assert all(texts[k] == clean[k] for k in range(20))
    assert passage not in texts[21] and "me@home" not in texts[21]
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 21
