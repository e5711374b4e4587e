"""Fitting, persistence and evaluation of feature preprocessors, gradient-boosted trees and baselines."""
