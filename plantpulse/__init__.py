"""plantpulse: condition monitoring of a machine fleet on Spark.

Cleaning and validating sensor readings, vibration features and bearing
diagnostics, health scoring, anomaly models, fault classifiers, reliability and
survival estimates, alerts and fleet reports, as DataFrame operators.
"""
