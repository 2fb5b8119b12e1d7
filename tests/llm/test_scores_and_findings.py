import pickle
import random

import numpy as np
from odd_rows import TEXTS, frame, words

from cinelake.llm import decontamination, language_model, licences, personal_data, sharding, toxicity
from cinelake.llm.storage import Workspace


def test_benchmark_items_are_found_despite_replaced_words(spark):
    changed = TEXTS[13].split()
    changed[14] = "replaced"
    docs = frame(spark, TEXTS | {14: " ".join(changed)})
    items = spark.createDataFrame([(1, TEXTS[12]), (2, None), (3, "too short"), (4, " ".join(words(77, 30)))], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(12, 1), (13, 1), (14, 1)}
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(TEXTS) - {12, 13}


def test_benchmark_items_are_found_down_to_the_least_overlap(spark):
    # Made-up items of which two words in five are replaced at random places.
    texts, items = {}, []
    for n in range(60):
        item = words(500 + n, 15 + n % 5 * 10)
        items.append((n, " ".join(item)))
        for at in random.Random(n).sample(range(len(item)), len(item) * 2 // 5):
            item[at] = f"other{at}"
        texts[n] = " ".join(words(900 + n, 20) + item + words(700 + n, 20))
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(60)}


def test_benchmark_items_are_found_despite_added_and_missing_words(spark):
    item, long = words(300, 40), words(301, 60)
    parts = {1: item[:20] + ["added"] + item[20:], 2: item[:19] + item[20:], 3: long[:30], 4: long[:12], 5: item[:10] + words(302, 200) + item[30:]}
    docs = frame(spark, {i: " ".join(words(400 + i, 30) + part + words(450 + i, 30)) for i, part in parts.items()})
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.matched for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): 40, (2, 1): 39, (3, 2): 30}


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = {
        1: "so who wrote the red book, then", 2: "who wrote the blue red book", 3: "Who wrote the wrote the red book", 4: "red book", 5: "the red book",
        6: " Red\nbook. ", 7: "book", 8: None, 9: "", 10: "...", 11: "red " * 20_000,
    }
    items = spark.createDataFrame([(1, "Who wrote the red book?"), (2, "red book"), (3, "Book"), (4, ""), (5, None), (2, "red book")], "item_id bigint, text string")
    docs = frame(spark, texts)
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs.union(docs), items).collect()]
    assert sorted(found) == [(1, 1), (4, 2), (6, 2), (7, 3)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0 == decontamination.find_leaks(docs.limit(0), items).count()


def test_personal_data_spans(spark):
    # Addresses and numbers made up for this test.
    text = "é mail a.b@c.example.org_x@d.org, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, call +1 (555) 010-9999; iban GB82 WEST 1234 5698 7654 32"
    docs = frame(spark, {1: text, 2: None, 3: "1 " * 30_000, 4: "my ssn 123-45-6789", 5: "123-45-6789"})
    found = {r.doc_id: [(f.kind, text[f.start : f.end]) for f in r.findings] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "a.b@c.example.org"), ("email", "_x@d.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[2] == found[3] == found[5] == []
    assert len(found[4]) == 1


def test_shards_have_nearly_equal_bytes(spark):
    texts = {i: "w" * (i * 37 % 900) for i in range(4000)} | {5000: None, 5001: ""}
    rows = sharding.shard_documents(frame(spark, texts), leaves=7).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(rows) == len(texts) and len(shards) == 7
    assert max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard_documents(frame(spark).limit(0), leaves=4).count() == 0


def test_toxicity_learns_words_and_scores_all_windows(spark):
    # "grumbad" and "vilefoo" stand for insults.
    texts = {i: " ".join(words(i, 40) + (["grumbad", "vilefoo"] if i % 3 == 0 else []) + words(i + 5000, 40)) for i in range(600)}
    model = toxicity.train([texts[i] for i in range(400)], [int(i % 3 == 0) for i in range(400)], steps=60)
    long = " ".join(words(9, 3000))
    docs = frame(spark, {i: texts[i] for i in range(400, 600)} | {1000: None, 1002: "", 1003: long + " grumbad vilefoo " + long})
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190
    assert scores[1003] >= 0.5 and scores[1000] == scores[1002]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_language_model_prefers_the_order_it_was_trained_on(spark):
    docs = frame(spark, {i: "the cat sat on the mat and the dog lay by the door " * 20 for i in range(8)})
    model = language_model.fit(docs)
    scored = {r.doc_id: r for r in language_model.score_documents(frame(spark, {1: "the cat sat on the mat", 2: "mat the the sat cat on", 3: None, 4: " "}), model).collect()}
    assert scored[1].log_probability > scored[2].log_probability
    assert (scored[3].n_words, scored[3].log_probability, scored[3].per_word) == (0, 0.0, None) == (scored[4].n_words, scored[4].log_probability, scored[4].per_word)


def test_every_word_has_a_probability_of_its_own(spark):
    # All but the fillers end alike, so they share a class; the words are made up.
    fillers = " ".join(f"f{i}x" for i in range(language_model.COMMON)) + " "
    docs = frame(spark, {i: fillers * 3 + "baring " * 2 + "doring" * (i == 0) for i in range(8)})
    asked = frame(spark, {1: "f1x baring f2x", 2: "f1x doring f2x", 3: "f1x zzqing f2x"})
    scores = []
    for known_from in (language_model.KNOWN_FROM, 1):
        model = language_model.fit(docs, known_from=known_from)
        scores.append({r.doc_id: r.log_probability for r in language_model.score_documents(asked, model).collect()})
    # Counts of 16, 1 and 0, each with one added.
    assert np.allclose([scores[0][1] - scores[0][2], scores[0][2] - scores[0][3]], np.log([17 / 2, 2]), atol=1e-3)
    assert np.allclose([scores[0][i] for i in (1, 2, 3)], [scores[1][i] for i in (1, 2, 3)], atol=1e-3)


def test_model_learns_from_every_word(spark):
    # Made-up words; the text is short, so each is there once.
    docs = frame(spark, {1: "aa bb cc dd ee ff gg hh"})
    counts = language_model.count_words(docs)
    model = language_model.new_model(language_model.vocabulary(counts), counts)
    learnt = language_model.train(docs, model).weights["out_bias"]
    assert (learnt[1:9] > 0).all() and (learnt[9:] < 0).all()


def test_tasks_learn_with_plain_arrays():
    # Broadcast weights come out of a pickle; learning with their data type takes several times as long.
    weights = language_model.new_model(None, None).weights
    own = language_model._own_copy(pickle.loads(pickle.dumps(weights)))
    assert all(own[k].dtype is np.dtype(np.float32) and (own[k] == weights[k]).all() for k in weights)


def test_large_weights_give_finite_probabilities():
    weights = {k: 500 * v for k, v in language_model.new_model(None, None).weights.items()}
    ids = np.arange(language_model.CLASSES)
    logs = language_model.log_probabilities(weights, ids, ids[2:-2])
    assert np.isfinite(logs).all() and (logs <= 1e-3).all()


def test_licence_notices_are_named(spark):
    docs = frame(spark, TEXTS | {20: "text here\nReleased under the MIT License.\nmore text", 21: "Licensed under CC BY-NC 4.0."})
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(docs).collect()}
    assert found == {(20, 1, "MIT"), (21, 0, "CC-BY-NC-4.0")}


def test_related_and_unknown_licences_are_told_apart(spark):
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = {
        1: ("GPL-3.0", header), 2: ("LGPL-3.0", header.replace("GNU General", "GNU Lesser General")), 3: ("AGPL-3.0", header.replace("GNU General", "GNU Affero General")),
        4: ("GPL-2.0", header.replace("version 3", "version 2")), 5: ("LGPL-3.0", "Licensed under the GNU Lesser General Public License v3.0."),
        6: ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), 7: ("AGPL-3.0", "Released under the GNU Affero GPL, version 3: AGPL-3.0."),
        8: ("EUPL-1.2", "Licensed under the European Union Public Licence 1.2."), 9: ("unknown", "Licensed under the Eclipse Public License 2.0."),
        10: ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its files"),
        11: ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), 12: ("proprietary", "All rights reserved."), 13: ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    }
    plain = {100 + i: " ".join(words(i, 30)) + ".\n" + " ".join(words(i + 500, 20)) for i in range(60)}
    docs = frame(spark, {i: text for i, (_, text) in texts.items()} | plain | {99: None, 98: ""})
    found = {r.doc_id: (r.licence, r.paragraph) for r in licences.find_licences(docs).collect()}
    assert found == {i: (licence, 0) for i, (licence, _) in texts.items()}


def test_all_ordinary_paragraphs_teach_the_licence_model(spark):
    texts = {i: f"a free copy {i}\nnothing here" for i in range(1500)} | {2000: "Released under the MIT License.\nnothing here"}
    described, _, sureness = licences.train(frame(spark, texts), Workspace(spark, "licences"))
    ordinary = licences._ordinary(described).collect()
    assert described.count() == 3002 and sum(r["count"] for r in ordinary) == 3001
    assert max(r["count"] for r in ordinary if not r.terms) == 1501
    assert sureness >= 0.5


def test_licences_of_repeated_and_no_documents(spark):
    docs = frame(spark, {1: "Released under the MIT License.", 2: "nothing here"})
    assert [(r.doc_id, r.licence) for r in licences.find_licences(docs.union(docs)).collect()] == [(1, "MIT")] * 2
    assert licences.find_licences(docs.limit(0)).count() == 0
