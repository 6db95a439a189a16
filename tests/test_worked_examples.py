import pytest

from loanloom import catalog
from tests.helpers import texts
from tests.worked_examples import EXAMPLES


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.job)
def test_job_output_matches_hand_calculated_result(spark, extracts, example):
    job = catalog.jobs()[example.job]
    result = job(spark, extracts(**example.tables), **example.options or {})
    assert (
        texts(result.filter(example.where), *example.columns.split()) == example.result
    )
