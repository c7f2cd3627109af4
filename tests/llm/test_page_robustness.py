"""Malformed pages take time in proportion to their length, and page functions run where the library is not installed."""

import os
import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle

from gridledger.llm import page_text

# Made-up pages of about a megabyte.
MALFORMED = {"open tags": "<a " * 350_000, "open scripts": "<script " * 130_000, "declarations": "<!" * 500_000,
             "odd quotes": "<a '\"" * 200_000, "deep": "<div>a" * 170_000, "end tags": "<div></p>" * 110_000}


@pytest.mark.parametrize("name", MALFORMED)
def test_malformed_pages_are_quick(name):
    start = time.process_time()
    page_text.main_text(MALFORMED[name], True)
    assert time.process_time() - start < 5


def test_functions_are_sent_whole(tmp_path):
    page = "<body><nav>Menu</nav><article><p>Some   text</p></article></body>"
    extract, classes = page_text.main_text, page_text.template_classes
    (tmp_path / "f").write_bytes(cloudpickle.dumps(lambda: extract(page, True, classes(None))))
    code = "import pickle, sys; sys.modules['gridledger'] = None; print(pickle.load(open('f', 'rb'))())"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True,
                          env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
    assert done.stdout == "Some text\n", done.stderr[-500:]
