"""The classifier's accuracy on labels it has not seen."""

import random
from zlib import crc32

from meterdrop.llm import quality


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(3)
    syllables = ["an", "the", "re", "ou", "st", "ing", "er"]
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 4))) for _ in range(60)]
        good = rnd.random() < 0.7
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words]), "c"))
        labels.append((i, int(good), 0))
    rows += [(9000, None, "c"), (9001, "", "c"), (None, "x", "c")]
    labels += [(None, 1, 0), (3, None, 0), (4, labels[4][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.quality_scores(docs, marks).collect()}
    assert len(got) == len(rows)
    assert all(r.held_out == (i is not None and crc32(str(i).encode()) % 5 == 0)
               for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    unseen = [i for i in range(900) if got[i].held_out]
    assert sum(got[i].predicted == labels[i][1] for i in unseen) >= 0.97 * len(unseen)
    assert got[9000].score == got[9001].score
    assert quality.keep_good(docs, marks).columns == docs.columns
    unlabelled = quality.quality_scores(docs, marks.limit(0)).first()
    assert unlabelled.score == 0.5
    assert quality.quality_scores(docs.limit(0), marks).count() == 0
