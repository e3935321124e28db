"""Predictive models trained on features pooled across all stocks."""
