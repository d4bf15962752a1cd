"""The filter audit against a document-by-document count."""
import itertools
import re
from collections import defaultdict

import pytest

from mixrank.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, fails string"
LABELS = "doc_id long, quality int, toxic int, text string"

# Made up for the test: every filter fails somewhere, alone and with others; texts repeat, also across sources.
WORDS = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, WORDS, "a", None), (2, WORDS, "a", None), (2, WORDS, "a", None), (3, WORDS, "b", None), (None, WORDS, "b", None),
    (4, "same " * 60, "a", None), (5, WORDS.upper(), None, None), (6, WORDS + "\x0b# ", "", None), (7, None, "a", None),
    (8, "", "b", None), (9, "A B C #", "b", None), (10, "A B C #", "a", None), (11, "é É " * 70, "b", None), (None, None, None, None)]
MARKS = [(2, 1, 0, ""), (2, None, 1, ""), (4, 1, 1, ""), (9, 0, 1, ""), (None, 1, 1, ""), (99, 1, 1, ""), (10, None, None, None)]


def by_document(rows, marks):
    good, toxic = ({r[0] for r in marks if r[i] == 1 and r[0] is not None} for i in (1, 2))
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    counts = defaultdict(lambda: [0] * 6)
    for doc, text, source, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {f for f, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc is not None and first[text] < doc}.items() if failed}
        for order in itertools.permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                gone, c = bool(fails & set(order[:step - 1])), counts[source or "", "".join(order), step]
                here = f in fails and not gone
                for i, add in enumerate((not gone and f not in fails, here, f in fails and gone, fails == {f}, here and doc in good, here and doc in toxic)):
                    c[i] += add
    shapley = defaultdict(int)
    for (part, order, step), c in counts.items():
        shapley[part, order[step - 1]] += c[1]
    return {(*k, *c, shapley[k[0], k[1][k[2] - 1]]) for k, c in counts.items()}


@pytest.mark.parametrize("rows, marks", [(ROWS, MARKS), (ROWS, []), ([], MARKS)])
def test_counts_equal_those_of_single_documents(spark, rows, marks):
    got = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, LABELS)).collect()
    assert len(got) == len({tuple(r)[:3] for r in got})
    assert {tuple(r) for r in got} == by_document(rows, marks)
