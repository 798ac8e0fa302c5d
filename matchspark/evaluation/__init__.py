"""Forecast evaluation metrics.

Every function takes forecasts with their actual results, plus the non-null grouping columns ``by`` that
identify each forecaster, so one job can evaluate any number of models, rules or segments.
"""
