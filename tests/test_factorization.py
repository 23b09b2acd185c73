"""Tests for factor model fitting against dense matrix computations and MLlib."""

import numpy as np
import pytest
from hypothesis import settings
from basketwise.models import FactorSettings
from basketwise.operators.recommending import as_lists
from basketwise.sources.tables import load
from tests.comparing import query

KNOWN_PRODUCT_FILTER = (
    "quantity IS NOT NULL AND product_id IN (SELECT product_id FROM product_factors)"
)
KNOWN_CUSTOMER_FILTER = "contact_id IN (SELECT contact_id FROM customer_factors)"


def test_factor_settings_reject_zero_regularisation():
    with pytest.raises(ValueError, match="regularisation"):
        FactorSettings(regularisation=0)
