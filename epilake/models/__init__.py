"""Distributed models for forecasting, nowcasting, peer group clustering and imputation.

No model runs Python per row, and at most a few coefficients are collected to the driver.
"""
