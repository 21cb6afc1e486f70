"""Scorecard cards, narratives and the report JSON on the golden facts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetpulse.operators import diagnosis
from fleetpulse.operators.model import ReportModel

D = dt.date(2024, 1, 10)


def test_narrative_amounts(golden):
    rows = {r["scope"]: r for r in diagnosis.change_narrative(ReportModel(golden)).where(F.col("report_date") == D).collect()}
    b = rows["bangalore"]
    assert (b["earnings_up"], b["earnings_amount"], b["credits_orders"]) == (True, 504, True)
    assert (b["completion_up"], b["completion_amount"], b["orders_up"], b["orders_amount"]) == (True, 3.4, True, 9)
    h = rows["hyderabad"]
    assert (h["earnings_up"], h["earnings_amount"], h["revenue_helped"]) == (True, 0, False)
    assert (h["orders_up"], h["orders_amount"]) == (False, 5)
    assert rows["hyderabad"]["trend_up"] and "₹0" in h["earnings_text"]


def test_action_plans_on_golden(golden):
    rows = {r["scope"]: r for r in diagnosis.action_plan(ReportModel(golden)).where(F.col("report_date") == D).collect()}
    assert (rows["all"]["action"], rows["all"]["amount_inr"]) == ("completion", 5000)
    assert (rows["bangalore"]["action"], rows["bangalore"]["amount_inr"]) == ("demand", None)
    assert rows["hyderabad"]["action"] == "completion" and "₹5,000" in rows["hyderabad"]["text"]
