-- (fragment) per (market, key): rows, classes and outcome type of training
{tokens}
{types}
