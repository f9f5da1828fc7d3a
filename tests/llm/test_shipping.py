"""What tasks receive must load on executors that do not have this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tallyward.llm.blocks import Tally
from tallyward.llm.extraction.network import BlockLabeller
from tallyward.llm.impacts import ImpactIndex
from tallyward.llm.language import LanguageModel
from tallyward.llm.multiprobe import HashFamily
from tallyward.llm.pieces import Vocabulary
from tallyward.llm.vectors import scan_all
from tallyward.llm.warc import salvage
from tallyward.runtime import register_pickle_by_value

UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['tallyward'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_loads_without_the_package():
    register_pickle_by_value()
    shipped = [
        Tally,
        BlockLabeller,
        ImpactIndex,
        LanguageModel,
        HashFamily,
        Vocabulary,
        scan_all,
        salvage,
    ]
    loaded = subprocess.run(
        [sys.executable, "-c", UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(shipped),
        capture_output=True,
    )
    assert loaded.returncode == 0, loaded.stderr.decode()
