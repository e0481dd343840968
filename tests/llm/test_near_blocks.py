"""Members of a large group share a block key, whatever else some of them have in common."""

import pyarrow as pa

from rfmlens.llm.near_texts import _chosen_prefix


def test_members_of_a_large_group_share_their_home():
    group = [[{"cost": 2000, "key": 7, "level": 1}, {"cost": 2 + k % 900, "key": 100 + k // 2, "level": 1}] for k in range(2000)]
    homes = _chosen_prefix(pa.array([10] * 2000), pa.array(group), 90).field("home")
    assert homes.unique().to_pylist() == [7]
