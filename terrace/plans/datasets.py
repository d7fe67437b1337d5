"""Declare datasets as a dependency graph, and rebuild all of them or only those affected by a change."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from terrace.operators.expectations import Expectation, enforce_expectations
from terrace.plans.run_log import build_expectation_metadata
from terrace.tables.definition import Definition
from terrace.tables.store import Store
from terrace.tables.versions import CommitMetadata


@dataclass(frozen=True)
class Dataset:
    """A table that ``build`` derives from its materialized ``inputs``, passed in the declared order.

    Rows that fail a ``drop`` expectation are excluded. Expectation metrics are computed on the output of
    ``build``, or on the input named by ``count_on`` when ``build`` filters out rows that should be counted.
    Without a ``definition``, the table uses the schema of the output.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    definition: Definition | None = None
    expectations: Sequence[Expectation] = ()
    count_on: str | None = None


def topological_order(
    datasets: Collection[Dataset], changed: Collection[str] | None = None
) -> list[Dataset]:
    """Return the changed datasets (all by default) and their downstream dependents in topological order."""
    by_name = {dataset.name: dataset for dataset in datasets}
    if len(by_name) < len(datasets):
        raise ValueError("two datasets have the same name")
    unknown_names = {
        *(changed or ()),
        *(name for dataset in datasets for name in dataset.inputs),
    } - by_name.keys()
    if unknown_names:
        raise ValueError(f"unknown datasets: {sorted(unknown_names)}")
    try:
        order = list(
            TopologicalSorter(
                {name: by_name[name].inputs for name in sorted(by_name)}
            ).static_order()
        )
    except CycleError as error:
        raise ValueError(
            f"datasets form a cycle: {' -> '.join(error.args[1])}"
        ) from error
    stale_names = set(by_name if changed is None else changed)
    for name in order:
        if stale_names.intersection(by_name[name].inputs):
            stale_names.add(name)
    return [by_name[name] for name in order if name in stale_names]


def refresh_datasets(
    store: Store,
    datasets: Collection[Dataset],
    changed: Collection[str] | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Rebuild the datasets returned by ``topological_order``. A failure leaves its table unchanged and stops the run."""
    stale_datasets = topological_order(datasets, changed)
    for dataset in stale_datasets:
        if dataset.definition:
            store.table(dataset.name).create(dataset.definition)
    for dataset in stale_datasets:
        input_versions = {name: store.table(name).current() for name in dataset.inputs}
        input_dfs = {
            name: store.table(name).read(version)
            for name, version in input_versions.items()
        }
        output_df = dataset.build(*(input_dfs[name] for name in dataset.inputs))
        dfs_to_check = (
            {dataset.count_on: input_dfs[dataset.count_on]}
            if dataset.count_on
            else {dataset.name: output_df}
        )
        store.table(dataset.name).overwrite(
            enforce_expectations(output_df, dataset.expectations),
            definition=dataset.definition or Definition(output_df.schema),
            progress={name: version.number for name, version in input_versions.items()},
            notes={
                **(notes or {}),
                **build_expectation_metadata(dfs_to_check, dataset.expectations),
            },
        )
