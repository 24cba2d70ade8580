"""Term weighting models implemented as Column expressions, so scoring runs entirely in the JVM.

A model is a function of `Evidence`. Set its parameters with `functools.partial`, as in
`partial(MODELS["bm25"], b=0.4)`, or define a custom model.
"""

from lexloom.models import classic, dfr, fields, parameter_free
from lexloom.models.evidence import Model

MODELS: dict[str, Model] = {
    "bm25": classic.bm25,
    "tf_idf": classic.tf_idf,
    "tf_idf_squared": classic.tf_idf_squared,
    "custom_tf_idf": classic.custom_tf_idf,
    "tf": classic.raw_frequency,
    "dl": classic.document_length,
    "dirichlet_lm": classic.dirichlet_lm,
    "linear_lm": classic.linear_lm,
    "dfr": dfr.dfr,
    "pl2": dfr.pl2,
    "bb2": dfr.bb2,
    "ifb2": dfr.ifb2,
    "inb2": dfr.inb2,
    "inl2": dfr.inl2,
    "in_expb2": dfr.in_expb2,
    "in_expc2": dfr.in_expc2,
    "dfr_bm25": dfr.dfr_bm25,
    "lgd": dfr.lgd,
    "dlh": parameter_free.dlh,
    "dlh13": parameter_free.dlh13,
    "dph": parameter_free.dph,
    "dfree": parameter_free.dfree,
    "dfree_klim": parameter_free.dfree_klim,
    "js_kls": parameter_free.js_kls,
    "xsqra_m": parameter_free.xsqra_m,
    "dfic": parameter_free.dfic,
    "dfiz": parameter_free.dfiz,
    "per_field": fields.per_field,
    "bm25f": fields.bm25f,
    "pl2f": fields.pl2f,
    "ml2": fields.ml2,
    "mdl2": fields.mdl2,
}
