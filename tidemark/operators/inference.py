"""Batch model inference: a model is a named function from a batch of prompts to answers.

``predict`` ships the model to executors and calls it once per Arrow batch through
``mapInPandas``, so a remote model client is created once per task, not per row. Calls
are retried; a row whose call keeps failing gets its error text instead of an answer so
the caller can route it to dead letters. Filter rows before calling: only the rows that
need an answer should reach the model.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Functions of this module run in Python workers; ship them with the task so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Model:
    """A text-in, text-out model. ``fn`` maps a list of prompts to a list of answers."""

    name: str
    fn: Callable[[list[str]], list[str]]


def predict(df: DataFrame, model: Model, prompt_col: str, output_col: str = "response",
            error_col: str = "error", retries: int = 3, backoff_seconds: float = 0.5, give_up_after: int = 8) -> DataFrame:
    """Append the model's answer to every row (one call per batch of rows).

    A batch is tried ``retries`` times. If it still fails, it is halved without further waiting, so
    that a bad prompt fails alone. Once ``give_up_after`` single prompts have failed and none has been
    answered, the model's host counts as dead and the batch's other prompts get the same error.
    """
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(output_col, T.StringType()), T.StructField(error_col, T.StringType())])

    def call(prompts: list[str]) -> tuple[list | None, str | None]:
        """(answer, error) of each prompt, or None and why the call failed."""
        try:
            answers = list(model.fn(prompts))
            if len(answers) != len(prompts):
                raise ValueError(f"{len(answers)} answers to {len(prompts)} prompts")
            return [(None, "no answer") if a is None else (str(a), None) for a in answers], None
        except Exception as exc:  # whatever the model's client raises
            return None, f"{type(exc).__name__}: {exc}"

    def ask(prompts: list[str]) -> list[tuple[str | None, str | None]]:
        answers, error = call(prompts)
        for attempt in range(1, retries):
            if answers is not None:
                break
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
            answers, error = call(prompts)
        if answers is not None:
            return answers
        if len(prompts) == 1:
            return [(None, error)]
        half, found, failed = len(prompts) // 2, [], 0
        parts = [prompts[half:], prompts[:half]]
        while parts:
            part = parts.pop()
            if failed is not None and failed >= give_up_after:
                found += [(None, error)] * len(part)
                continue
            answers, problem = call(part)
            if answers is not None:
                found, failed = found + answers, None
            elif len(part) == 1:
                found.append((None, problem))
                failed, error = None if failed is None else failed + 1, problem
            else:
                parts += [part[len(part) // 2:], part[: len(part) // 2]]
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = pdf[prompt_col].astype(object).where(pdf[prompt_col].notna(), "").tolist()
            answers = ask(prompts) if prompts else []
            pdf[output_col] = [a for a, _ in answers]
            pdf[error_col] = [e for _, e in answers]
            yield pdf

    return df.mapInPandas(run, schema)


def template_writer(prompts: list[str]) -> list[str]:
    """A deterministic stand-in model for environments without a model host.

    It turns each surge prompt into a fixed-form advisory by echoing the facts the prompt
    lists, so jobs and tests can run end to end offline.
    """
    out = []
    for p in prompts:
        facts = p.split("Facts:", 1)[-1].strip()
        out.append(f"ALERT: crowd surge. {facts} Action: add capacity on this direction and "
                   "deploy platform staff to manage boarding.")
    return out


TEMPLATE_MODEL = Model(name="template_writer", fn=template_writer)
