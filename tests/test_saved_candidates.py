"""Tests for saving candidate models, which can then forecast pairings like the production model."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from matchspark.errors import InputError
from matchspark.jobs import training
from matchspark.models.boosting import BoostingSettings
from matchspark.plans import folder
from matchspark.sources.schemas import PAIRINGS
from matchspark.streaming.forecasts import answer_pairing_requests

MINIMAL_SETTINGS = BoostingSettings(iterations=1)


def test_unknown_candidate_raises_input_error(spark, features_path, tmp_path):
    with pytest.raises(InputError, match="no candidate named oracle"):
        training.train_candidate(spark, features_path, str(tmp_path), "oracle")
