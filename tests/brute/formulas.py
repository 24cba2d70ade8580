"""Pure-Python reference implementations of the term weighting formulas."""

from math import e, exp, lgamma, log, log2, pi, sqrt


def evaluate_or_zero(formula, *args):
    """Evaluate the formula, returning 0 on a math domain error or division by zero."""
    try:
        return formula(*args)
    except (ValueError, ZeroDivisionError):
        return 0.0


def log2_factorial(z):
    if z <= -1:
        raise ValueError(z)
    return lgamma(z + 1) / log(2)


def poisson(x, m):
    return x * log2(x / m) + (m - x) * log2(e) + 0.5 * log2(2 * pi * x)


def bose_einstein(x, m):
    return x * log2((1 + m) / m) + log2(1 + m)


class Match:
    """Statistics for scoring one query term against one document.

    q is the query term weight, tf the term frequency, dl the document length, n the document frequency and
    F the collection frequency. The collection contains N documents and T tokens.
    """

    def __init__(self, q, tf, dl, n, F, N, T, fields=()):
        self.q = q
        self.tf = tf
        self.dl = dl
        self.n = n
        self.F = F
        self.N = N
        self.T = T
        self.fields = fields
        self.a = T / N
        self.t = tf * log2(1 + self.a / dl)
        self.u = tf * log(1 + self.a / dl)
        self.p = tf / dl
        self.s = (tf + 1) / (dl + 1)
        self.P = F / T
        self.B = 0.25 + 0.75 * dl / self.a
        self.E = dl * F / T
        self.ne = N * (1 - exp(-F / N))

    def R(self):
        return log2((self.N - self.n + 0.5) / (self.n + 0.5))

    def idf(self, frequency):
        return log2((self.N + 1) / (frequency + 0.5))

    def G(self, tfn):
        return (self.F + 1) / (self.n * (tfn + 1))

    def BE(self):
        def stirling_term(x, y):
            return (y + 0.5) * log2(x / y) + (x - y) * log2(x)

        N, F, tfn = self.N, self.F, self.t
        return (
            -log2(N - 1)
            - log2(e)
            + stirling_term(N + F - 1, N + F - tfn - 2)
            - stirling_term(F, F - tfn)
        )

    def H(self):
        return self.tf * log2(self.p / self.P) + 0.5 * log2(
            2 * pi * self.tf * (1 - self.p)
        )

    def D(self):
        return (
            (self.tf + 1) * log2(self.s / self.P)
            - self.tf * log2(self.p / self.P)
            + 0.5 * log2(self.s / self.p)
        )

    def normalised_fields(self):
        return [
            tf * log2(1 + avg_length / length)
            for tf, length, avg_length in self.fields
            if tf
        ]


def bm25(m, b=0.75):
    return 9 * m.q / (8 + m.q) * m.tf / (m.tf + 1.2 * (1 - b + b * m.dl / m.a)) * m.R()


def title_bm25(m):
    tf, length, avg_length = m.fields[0]
    return (
        9
        * m.q
        / (8 + m.q)
        * tf
        / (tf + 1.2 * (0.25 + 0.75 * length / avg_length))
        * m.R()
    )


def title_reward(m):
    return m.q * sqrt(m.fields[0][0]) * log2(1 + m.N / m.n) / sqrt(m.dl)


def pl2(m):
    return m.q * poisson(m.t, m.F / m.N) / (m.t + 1)


def _bm25f(m):
    tfn = sum(tf * avg_length / length for tf, length, avg_length in m.fields if tf)
    return 9 * m.q / (8 + m.q) * 2.2 * tfn / (1.2 + tfn) * m.R()


def _pl2f(m):
    tfn = sum(m.normalised_fields())
    return m.q * poisson(tfn, m.F / m.N) / (tfn + 1)


def _ml2(m):
    tfns = m.normalised_fields()
    residual = m.F - sum(tfns)
    field_sum = sum(log2_factorial(tfn) + tfn * log2(2 * m.N) for tfn in tfns)
    return (
        m.q
        * (
            field_sum
            - log2_factorial(m.F)
            + log2_factorial(residual)
            - residual * log2(1 - len(tfns) / (2 * m.N))
        )
        / (sum(tfns) + 1)
    )


def _mdl2(m):
    def divergence(frequency, prior):
        return frequency * log2(frequency / (m.F * prior)) + 0.5 * log2(frequency / m.F)

    tfns = m.normalised_fields()
    k = len(tfns)
    field_sum = sum(max(0, divergence(tfn, k / m.N)) for tfn in tfns)
    return (
        m.q
        * (
            k / 2 * log2(2 * pi * m.F)
            + field_sum
            + divergence(m.F - sum(tfns), 1 - k * k / m.N)
        )
        / (sum(tfns) + 1)
    )


def _js_kls(m):
    log_ratio = log2(1 + 1 / m.tf)
    return (
        m.q
        * m.tf
        * m.dl
        / (m.dl + 1)
        * (1 - m.p)
        * log_ratio
        * (log2(m.s / m.P) + m.tf * log_ratio)
    )


def _inl(normalise):
    return lambda m: m.q * normalise(m) / (1 + normalise(m)) * m.idf(m.n)


TF_IDF_MODELS = {
    "tf_idf": lambda m: m.q * 1.2 * m.tf / (m.tf + 1.2 * m.B) * log2(m.N / m.n + 1),
    "tf_idf_squared": lambda m: m.q
    * 1.2
    * m.tf
    / (m.tf + 1.2 * m.B)
    * log2(m.N / m.n) ** 2,
    "tf": lambda m: m.tf,
    "dl": lambda m: m.dl,
}
LANGUAGE_MODELS = {
    "dirichlet_lm": lambda m: log2(1 + m.tf * m.T / (2500 * m.F))
    + log2(2500 / (m.dl + 2500)),
    "linear_lm": lambda m: log2(1 + 0.15 * m.tf * m.T / (0.85 * m.F * m.dl)),
}
DFR_MODELS = {
    "pl2": pl2,
    "bb2": lambda m: m.q * m.G(m.t) * m.BE(),
    "ifb2": lambda m: m.q * m.G(m.t) * m.t * m.idf(m.F),
    "inb2": lambda m: m.q * m.G(m.t) * m.t * m.idf(m.n),
    "inl2": _inl(lambda m: m.t),
    "in_expb2": lambda m: m.q * m.G(m.t) * m.t * m.idf(m.ne),
    "in_expc2": lambda m: m.q * m.G(m.u) * m.u * m.idf(m.ne),
    "dfr_bm25": lambda m: 1001 * m.q / (1000 + m.q) * m.t / (m.t + 1.2) * m.R(),
    "lgd": lambda m: m.q * log2(1 + m.t * m.N / m.n),
}
PARAMETER_FREE_MODELS = {
    "dlh": lambda m: m.q * (m.H() + (m.dl - m.tf) * log2(1 - m.p)) / (m.tf + 0.5),
    "dlh13": lambda m: m.q * m.H() / (m.tf + 0.5),
    "dph": lambda m: m.q * (1 - m.p) ** 2 / (m.tf + 1) * m.H(),
    "dfree": lambda m: m.q * m.tf * log2(m.s / m.p) * m.D(),
    "dfree_klim": lambda m: m.q * m.tf * log2(m.s / m.p) * log2(m.p / m.P),
    "js_kls": _js_kls,
    "xsqra_m": lambda m: m.q * m.tf * (1 - m.p) ** 2 / (m.tf + 1) * m.D(),
}
INDEPENDENCE_MODELS = {
    "dfic": lambda m: m.q * log2((m.tf - m.E) ** 2 / m.E + 1) if m.tf > m.E else 0,
    "dfiz": lambda m: m.q * log2((m.tf - m.E) / sqrt(m.E) + 1) if m.tf > m.E else 0,
}
COMPOSED_DFR_MODELS = {
    "B+L": lambda m: m.q * m.BE() / (1 + m.t),
    "BM+none": lambda m: 9 * m.q / (8 + m.q) * 2.2 * m.t / (1.2 + m.t) * m.R(),
    "Br+L5": lambda m: m.q
    * poisson(m.t, m.dl / m.T)
    * (1 - m.t / m.a) ** 2
    / (1 + m.t),
    "DFR_BM+none": DFR_MODELS["dfr_bm25"],
    "IF+L": lambda m: m.q * m.t * m.idf(m.F) / (1 + m.t),
    "In+LL": lambda m: m.q * m.t * m.idf(m.n) * log2((1 + m.t) / m.t),
    "In_exp+L": lambda m: m.q * m.t * m.idf(m.ne) / (1 + m.t),
    "P+B": lambda m: m.q * poisson(m.t, m.F / m.N) * m.G(m.t),
    "PL+none": pl2,
}
LENGTH_NORMALISATION_MODELS = {
    "0": _inl(lambda m: m.tf),
    "1": _inl(lambda m: m.tf * m.a / m.dl),
    "2": _inl(lambda m: m.t),
    "2exp": _inl(lambda m: m.u),
    "3": _inl(lambda m: 1000 * (m.tf + 1000 * m.P) / (m.dl + 1000)),
    "B": _inl(lambda m: m.tf / m.B),
    "F": _inl(lambda m: m.tf * m.dl / m.a),
    "J": _inl(lambda m: 0.5 * m.tf + 0.5 * m.E),
    "JN": _inl(lambda m: 0.5 * m.tf + 0.5 * m.dl * m.n / m.N),
    "P": _inl(lambda m: m.tf * sqrt(m.a / m.dl)),
    "Static": _inl(lambda m: 1),
}
CUSTOM_TF_IDF_MODELS = {
    "pivoted": lambda m: m.q * m.tf / m.B * log2(m.N / m.n),
    "saturated": lambda m: m.q * 2.2 * m.tf / (1.2 + m.tf) * m.idf(m.n),
    "log": lambda m: m.q * (1 + log2(1 + log2(m.tf))) * log2(m.N / m.n) / log2(m.N),
    "pivoted_saturated": lambda m: m.q
    * 2.2
    * m.tf
    / (1.2 * m.B + m.tf)
    * m.idf(m.n)
    / log2(m.N + 1),
    "pivoted_log": lambda m: m.q * (1 + log2(1 + log2(m.tf))) / m.B * log2(m.N / m.n),
}
FIELD_MODELS = {"bm25f": _bm25f, "pl2f": _pl2f}
MULTINOMIAL_MODELS = {"ml2": _ml2, "mdl2": _mdl2}


def proximity_bonus(model, m, dl, N, T):
    if model == "mrf":
        return log2(1 + m * T / (80 * N)) + log2(4000 / (dl + 4000))
    avg_windows = (T - N) / N
    if m == 0 or avg_windows <= 1:
        return 0.0
    tfn = m * log2(1 + avg_windows / (dl - 1))
    log_fact = log2_factorial
    return (
        -log_fact(avg_windows)
        + log_fact(tfn)
        + log_fact(avg_windows - tfn)
        + tfn * log2(avg_windows)
        - (avg_windows - tfn) * log2(1 - 1 / avg_windows)
    ) / (1 + tfn)


def expansion_weights(tf, feedback_length, F, N, T):
    p, P = tf / feedback_length, F / T

    def divergence():
        return p * log2(p / P) + p * log2((1 - p) / (1 - P))

    divergence_models = {
        "kl": lambda: p * log2(p / P),
        "kl_correct": divergence,
        "kl_complete": lambda: feedback_length * divergence()
        + 0.5 * log2(2 * pi * tf * (1 - p)),
        "ba": lambda: feedback_length * divergence() + 0.5 * log2(2 * pi * F * (1 - p)),
    }
    weights = {
        "bo1": bose_einstein(tf, F / N),
        "bo2": bose_einstein(tf, tf * feedback_length / T),
        "information": -log2(p),
    }
    return weights | {
        name: 0.0 if p < P else evaluate_or_zero(formula)
        for name, formula in divergence_models.items()
    }
