import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, documents
from tests.llm.relays import enforce_relay_fan_in
from wakemap.execution import create_local_df
from wakemap.llm.blocks import (
    BlockConfig,
    build_document_blocks,
    reply_to_senders,
    shuffle_entries,
    text_arrays,
    blocks_to_df,
)
from wakemap.llm.components import connected_components
from wakemap.llm.packing import pack, unpack
from wakemap.llm.scratch import Scratch, materialize_result


def test_pack_round_trip_preserves_values_and_dtypes():
    arrays = {
        "empty": np.zeros(0, np.uint64),
        "ascending": np.array([5, 5, 2**63, 2**64 - 1], np.uint64),
        "signed": np.array([-3, -1, 0, 7]),
        "strided": np.arange(10, dtype=np.int32)[::-3],
        "flags": np.array([True, False]),
        "floats": np.array([0.5, 1.5, np.inf], np.float32),
    }
    restored = unpack(pack(arrays))
    for name, expected in arrays.items():
        assert restored[name].dtype == expected.dtype and np.array_equal(
            restored[name], expected
        )


@pytest.mark.parametrize("fan_out", [3, 512])
def test_replies_preserve_request_order_regardless_of_hop_count(spark, fan_out):
    def build_requests(_, block):
        doc_ids = block["doc_id"][np.argsort(block["doc_id"] % 20, kind="stable")]
        return doc_ids % 20, {"doc_id": doc_ids}

    def build_replies(address, requests):
        return {
            "echo": requests["doc_id"] * 100 + address,
            "company": np.full(len(requests["doc_id"]), len(requests["doc_id"])),
        }

    def read_replies(address, block, replies):
        return (
            build_requests(address, block)[1]["doc_id"],
            replies["echo"],
            replies["company"],
        )

    blocks = build_document_blocks(
        documents(spark, [(n, "") for n in range(400)]),
        text_arrays,
        BlockConfig(2000, fan_out),
    )
    rows = blocks_to_df(
        read_replies,
        "doc_id long, echo long, company long",
        blocks,
        reply_to_senders(build_replies, shuffle_entries(build_requests, 20, blocks)),
    ).collect()
    assert blocks.count > 9 and sorted(rows) == [
        (n, n * 100 + n % 20, 20) for n in range(400)
    ]


@pytest.mark.parametrize(("addresses", "fan_out", "origins"), [(25, 24, 5), (26, 5, 3)])
def test_relay_fan_in_is_bounded_just_above_fan_out_limit(
    spark, monkeypatch, addresses, fan_out, origins
):
    def send_to_all(sender, _):
        return np.arange(addresses), {"value": np.full(addresses, sender)}

    enforce_relay_fan_in(monkeypatch, origins)
    blocks = build_document_blocks(
        documents(spark, [(n, "") for n in range(930)]),
        text_arrays,
        BlockConfig(2000, fan_out),
    )
    shuffled = shuffle_entries(send_to_all, addresses, blocks)
    rows = blocks_to_df(
        lambda address, entries: ([address], [entries["value"]]),
        "address long, held array<long>",
        shuffled,
    ).collect()
    assert sorted(rows) == [(address, list(range(30))) for address in range(addresses)]


def test_connected_components_handles_long_path_star_and_cycles(spark):
    path = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(500, 900)),
        (1000, 1000),
        (1001, 1002),
        (1002, 1001),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    with Scratch() as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_scratch_removes_intermediate_tables_on_failure_and_keeps_results(spark):
    with pytest.raises(ZeroDivisionError), Scratch() as scratch:
        intermediate_df = scratch.store(spark.range(3))
        files = [Path(urlsplit(uri).path) for uri in intermediate_df.inputFiles()]
        result_df = materialize_result(intermediate_df)
        raise ZeroDivisionError
    assert (
        files
        and not any(file.parent.exists() for file in files)
        and result_df.count() == 3
    )
