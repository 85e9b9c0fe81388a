"""Scalers and regression models. A fitted model's ``transform`` adds a ``prediction`` column."""
