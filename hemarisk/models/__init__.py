"""Training and cross-validation of risk models on partitioned tables."""
