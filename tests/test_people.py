"""People behind contacts and leads, against union-find in plain Python."""

from __future__ import annotations

import pytest
from table_results import data_dir

from quarry.operators.graph import connected_components
from quarry.plans.people import unified_people, unified_people_job
from quarry.tables import read_table


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def expected_people(contacts, leads):
    records = [(("CONTACT", i), email, None) for i, email in contacts] + [(("LEAD", i), email, to) for i, email, to in leads]
    known = {record for record, _, _ in records}
    links = [(record, record) for record in known]
    first = {}
    for record, email, to in records:
        if email:
            links.append((record, first.setdefault(email.lower(), record)))
        if to and ("CONTACT", to) in known:
            links.append((record, ("CONTACT", to)))
    master = union_find(links)
    sizes = {}
    for record, _, _ in records:
        sizes[master[record]] = sizes.get(master[record], 0) + 1
    return sorted((*record, *master[record], sizes[master[record]]) for record, _, _ in records)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_of_the_tables(spark, folder):
    d = data_dir(folder)
    contacts = [tuple(r) for r in read_table(spark, d, "contacts").select("contact_id", "email").collect()]
    leads = [tuple(r) for r in read_table(spark, d, "leads").select("lead_id", "email", "converted_contact_id").collect()]
    assert sorted(tuple(r) for r in unified_people_job(spark, d).collect()) == expected_people(contacts, leads)


def test_a_long_chain_is_one_person(spark):
    # made-up records: each lead shares an address with one contact and was converted into the next
    contacts = [(f"c{i:03}", f"P{i}@x.org") for i in range(60)] + [("c900", None), ("c901", "")]
    leads = [(f"l{i:03}", f"p{i}@X.org", f"c{i + 1:03}") for i in range(59)] + [("l900", "", "missing"), ("l901", None, ""), ("l902", "alone@x.org", None)]
    got = unified_people(spark.createDataFrame(contacts, "contact_id string, email string"), spark.createDataFrame(leads, "lead_id string, email string, converted_contact_id string"))
    got = sorted(tuple(r) for r in got.collect())
    assert got == expected_people(contacts, leads)
    assert ("LEAD", "l058", "CONTACT", "c000", 119) in got


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "a int, b int"), "a", "b").count() == 0
