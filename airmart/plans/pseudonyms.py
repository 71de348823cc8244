"""Tickets for analysts who may not see personal data."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.session import run_location
from airmart.sinks.tables import read_target, write_table
from airmart.sources.model import load_model


def pseudonym(column: str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of a text: equal for equal texts, and untraceable without the secret.

    It is computed in Python because a secret among built-in functions would stand in the query
    plan, and with it in Spark's event log.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        # The sign before a text tells an empty one from none.
        return pd.Series([hmac.new(key, b"" if v is None else b"=" + v.encode(), hashlib.sha256).hexdigest()
                          for v in values], dtype=object)

    return keyed(column)


def pseudonymised_tickets(tickets: DataFrame, secret: str) -> DataFrame:
    """Ticket, booking and the passenger's pseudonym; no document number, name or contact data."""
    return tickets.select("ticket_no", "book_ref", pseudonym("passenger_id", secret).alias("passenger"))


def run_pseudonymised_tickets(spark: SparkSession, source_dir: str, secret: str | None = None,
                              target: str | None = None) -> DataFrame:
    """Publish the tickets at ``target``, replacing those published before.

    The same secret gives a passenger the same pseudonym in every run.  Without one a new
    secret is drawn and forgotten, and pseudonyms hold for this publication only.
    """
    target = target or run_location(spark, "pseudonymised_tickets")
    tickets = load_model(spark, source_dir).table("tickets", "book_ref", "passenger_id")
    write_table(pseudonymised_tickets(tickets, secret or secrets.token_hex(32)), target)
    return read_target(spark, target)
