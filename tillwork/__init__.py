"""Shop analytics on PySpark: purchase funnels, sales reports, dates, license plates and text files."""

__version__ = "0.1.0"
