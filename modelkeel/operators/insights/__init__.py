"""Model error analysis, fairness metrics, treatment effects and counterfactuals."""
