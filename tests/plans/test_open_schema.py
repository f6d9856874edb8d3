"""Tests comparing the open-schema submission with a reference parser and model fit."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantcast.conventions import PREDICTORS
from grantcast.jobs import submissions
from tests import brute_force


def fields(line):
    parts = (
        part.strip(" ") for part in re.findall(r',((?:[^,"]+|"[^"]*"?)*)', "," + line)
    )
    return [part[1:-1] if re.fullmatch('(?s)".*"', part) else part for part in parts]


def value(field):
    if re.fullmatch(r"[+-]?[0-9]{1,18}(\.0*)?", field):
        return int(field.split(".")[0])
    return None if field in ("", "NA") else field


def records(lines):
    """Yield each record as a dict keyed by lowercase column name, or an empty dict if malformed."""
    files = defaultdict(list)
    for file_id, _, text in sorted(zip(*lines.to_pydict().values())):
        text = text.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
        files[file_id] += [text] if text.strip(" ") else []
    for header, *body in filter(None, files.values()):
        names = [name.lower() for name in fields(header)]
        for line in body:
            is_valid = line.count('"') % 2 == 0 and len(fields(line)) == len(names)
            yield (
                dict(zip(names[::-1], map(value, fields(line)[::-1])))
                if is_valid
                else {}
            )


def indicators(training, rows, name):
    counts = Counter(row[name] for row in training if row.get(name) is not None)
    sorted_levels = sorted(counts, key=lambda code: (isinstance(code, str), code))
    frequent_levels = [
        code for code in sorted_levels if counts[code] / counts.total() >= 0.01
    ]
    frequent_levels = (
        frequent_levels or sorted(sorted_levels, key=lambda code: -counts[code])[:1]
    )
    columns = [[row.get(name) == code for row in rows] for code in frequent_levels[1:]]
    if len(frequent_levels) < len(counts):
        columns.append([row.get(name) not in (None, *frequent_levels) for row in rows])
    return columns


@pytest.fixture
def tables(tables, own_tables):
    """Return the sample deliveries plus a training file with conflicting labels for some requests.

    The smallest sample has separable classes, so on its own it gives no identifiable probabilities.
    """
    for name in ("train_lines", "score_lines"):
        own_tables.add(name, tables.arrow(name))
    # These labels are synthetic test data.
    lines = [",".join(["action", *PREDICTORS])]
    for i, row in zip(range(20), filter(None, records(tables.arrow("score_lines")))):
        codes = [
            str(row[name]) if type(row.get(name)) is int else "" for name in PREDICTORS
        ]
        lines += [",".join([action, *codes]) for action in "01" + "1" * (i % 4)]
    extra_rows = [
        {"file_id": 10**9, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    own_tables.add("train_lines", extra_rows)
    return own_tables


def test_open_schema_submission_matches_reference_on_sample_data(tables):
    training = [
        row
        for row in records(tables.arrow("train_lines"))
        if row.get("action") in (0, 1)
    ]
    scoring = list(records(tables.arrow("score_lines")))
    predictors = sorted(
        {name for row in training for name in row} - {"", "action", "id"}
    )
    x_train, x_score = (
        np.array(
            [
                column
                for name in predictors
                for column in indicators(training, rows, name)
            ],
            float,
        ).T
        for rows in (training, scoring)
    )
    result = tables.result(submissions.run_open_schema_submission, "position")
    assert list(result.position) == list(range(1, len(scoring) + 1))
    assert list(result.id) == [
        row["id"] if type(row.get("id")) is int else None for row in scoring
    ]
    assert set(zip(result.predictors, result.width)) == {
        (len(predictors), x_train.shape[1])
    }

    outcomes = np.array([row["action"] for row in training])
    expected, is_identifiable = brute_force.identifiable_logistic(
        x_train, outcomes, x_score
    )
    assert (
        is_identifiable.any()
        and np.abs(result.action - expected)[is_identifiable].max() < 0.002
    )
