"""ML counterparts of the rule-based logic: segmentation, forecasting, recommendations and record linkage.

Predictive models take a ``cutoff`` and train only on data available before it. If the data extends past the
cutoff, the output includes actuals alongside predictions, so every run is also a backtest.
"""
