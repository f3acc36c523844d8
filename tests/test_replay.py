"""Requests counted together against each one tried on every row; rows and filters are made up."""

import json
import random

from tablesight.operators.filters import validate_filter_specs
from tablesight.operators.replay import count_matches

TYPES = {"name": "string", "qty": "integer", "price": "float"}
NAMES, QTY, PRICE = [None, "a", "B", "b c", "10", "true", "[1]"], [None, "1", "02", "+3", "-4"], [None, "1.0", "2.5", "1e1", "inf"]


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def _matches(rows, filters):
    """Number of matching rows, or None if a text that should be a number spells none."""
    total = 0
    for row in rows:
        passed = True
        for f in filters:
            cell, op, value = row[f["column"]], f["op"], f["value"]
            items = [v if isinstance(v, str) or v is None else json.dumps(v) for v in (value if isinstance(value, list) else [value])]
            if op == "is_null":
                passed &= (cell is None) == value
                continue
            if op == "contains":
                passed &= cell is not None and items[0].lower() in cell.lower()
                continue
            if TYPES[f["column"]] != "string":
                if any(v is not None and _number(v) is None for v in items):
                    return None
                items, cell = [None if v is None else float(v) for v in items], None if cell is None else float(cell)
            first, last = items[0], items[-1]
            if cell is None or (op != "in" and None in items):
                passed = False
            else:
                tests = {"eq": lambda: cell == first, "neq": lambda: cell != first, "gt": lambda: cell > first, "gte": lambda: cell >= first, "lt": lambda: cell < first, "lte": lambda: cell <= first}
                tests |= {"in": lambda: cell in items, "between": lambda: first <= cell <= last}
                passed &= tests[op]()
        total += passed
    return total


def test_counts_equal_trying_every_request(spark):
    r = random.Random(0)
    rows = [{"name": r.choice(NAMES), "qty": r.choice(QTY), "price": r.choice(PRICE)} for _ in range(200)]
    values = ["a", "b c", "10", "1", "x", 1, 2.5, 10, True, "[1]", " 3 "]
    requests = {0: [], 1: []}
    for i in range(2, 200):
        requests[i] = []
        for _ in range(r.randint(1, 3)):
            op = r.choice(["eq", "eq", "neq", "gt", "gte", "lt", "lte", "contains", "in", "is_null", "between"])
            value = {"is_null": r.choice([True, False]), "in": [r.choice([*values, None]) for _ in range(r.randint(1, 3))], "between": [r.choice([*values, None]), r.choice(values)]}.get(op, r.choice(values))
            requests[i].append({"column": r.choice(list(TYPES)), "op": op, "value": value})
    requests[200] = requests[2][::-1]
    asked = spark.createDataFrame([(i, [json.dumps(f) for f in fs]) for i, fs in requests.items()], "id long, filters array<string>")
    found = {x.id: x.total_matching for x in count_matches(asked, spark.createDataFrame(rows, "name string, qty string, price string"), TYPES).collect()}
    assert found == {i: _matches(rows, fs) for i, fs in requests.items()}
    assert count_matches(asked.limit(0), spark.createDataFrame(rows, "name string, qty string, price string"), TYPES).count() == 0


def test_texts_that_look_like_lists_are_scalars(spark):
    specs = ['[{"column":"a","op":"eq","value":"[1]"}]', '[{"column":"a","op":"eq","value":"{x"}]', '[{"column":"a","op":"eq","value":[1]}]', '[{"column":"a","op":"in","value":"[1]"}]', '[{"column":"a","op":"eq","value":{"b":1}}]', '[{"column":"a","op":"in","value":[]}]']
    table = spark.createDataFrame([(i, s) for i, s in enumerate(specs)], "id long, spec string")
    found = {r.id: r.valid for r in validate_filter_specs(table, table.spec, ["a"]).collect()}
    assert found == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
