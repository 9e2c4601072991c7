"""Writers: text folders, bucketed outputs and counter tables."""
