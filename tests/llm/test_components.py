import random

from fjord.llm.components import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(200, i) for i in range(100, 130)] + [(7, 7), (500, 501), (501, 500)]
    links += [(chance.randrange(1000, 1100), chance.randrange(1000, 1100)) for _ in range(60)]
    group = {i: i for link in links for i in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(group) and {r.id: r.component_id for r in found} == group


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
