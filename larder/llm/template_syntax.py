"""Parser and syntax tree for the chat template language.

    {{ expression }}                              output
    {% for name in expression %} {% endfor %}     with loop.index0, loop.first and loop.last
    {% if e %} {% elif e %} {% else %} {% endif %}
    {% set name = expression %}                   inside a loop, scoped to the current iteration
    {% generation %} {% endgeneration %}          output that a model is trained to produce
    {# comment #}

A minus sign inside a tag's braces strips the whitespace on that side. Expressions are a small
subset of Python: literals, lists, names, fields, indexes and slices, comparisons, and, or, not,
+, -, % on numbers, conditionals, `is none`, `is defined`, and `FUNCTIONS`, as in `trim(x)` or
`x | trim`. No other syntax is allowed, so a template cannot access object attributes or anything
outside its render context.
"""

import ast
import re
from collections.abc import Iterator
from typing import NamedTuple, NoReturn

from larder.errors import InputError

TAG_PATTERN = re.compile(
    r"""\{\#.*?\#\}|\{(?P<kind>[{%])(?P<left>-?)"""
    r"""(?P<code>(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"])*?)(?P<right>-?)[}%]\}""",
    re.DOTALL,
)

STRING_OR_FILTER_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\|\s*(?P<filter>\w+)"""
)

LITERALS = {"true": True, "false": False, "none": None}

ALLOWED_SYNTAX = (
    *(
        ast.Constant,
        ast.List,
        ast.Name,
        ast.Attribute,
        ast.Subscript,
        ast.Slice,
        ast.Call,
    ),
    *(
        ast.Compare,
        ast.Eq,
        ast.NotEq,
        ast.Lt,
        ast.LtE,
        ast.Gt,
        ast.GtE,
        ast.In,
        ast.NotIn,
    ),
    *(ast.BoolOp, ast.And, ast.Or, ast.UnaryOp, ast.Not, ast.USub),
    *(ast.BinOp, ast.Add, ast.Sub, ast.Mod, ast.IfExp, ast.Load),
)


class TemplateError(InputError):
    """Raised when a template is malformed or attempts a disallowed operation."""


class InputRejectedError(InputError):
    """Raised when a template rejects its input by calling raise_exception."""


def _reject_input(reason: str) -> NoReturn:
    raise InputRejectedError(reason)


FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
    "raise_exception": _reject_input,
}


class Output(NamedTuple):
    value: ast.expr


class Loop(NamedTuple):
    name: str
    items: ast.expr
    body: list


class Conditional(NamedTuple):
    test: ast.expr
    body: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Assignment(NamedTuple):
    name: str
    value: ast.expr


Node = Output | Loop | Conditional | Generation | Assignment


def parse(source: str) -> list[Node]:
    """Parse a template into a syntax tree. Plain text becomes a constant `Output` node."""
    return _block(_tokenize(source))[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield tokens of the form ("", text), ("=", expression) or (keyword, tag arguments)."""
    position, strip_leading = 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if unclosed := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"unclosed tag {unclosed[0]!r}")
        text = text.lstrip() if strip_leading else text
        yield "", text.rstrip() if tag and tag["left"] else text
        if tag is None:
            return
        if tag["kind"] == "{":
            yield "=", tag["code"]
        elif tag["kind"] == "%":
            keyword, *rest = tag["code"].split(maxsplit=1) or ["nothing"]
            yield keyword, "".join(rest)
        position = tag.end()
        strip_leading = bool(tag["right"])


def _block(
    tokens: Iterator[tuple[str, str]], *end_tags: str
) -> tuple[list[Node], str, str]:
    """Parse up to one of `end_tags`; return the nodes and that tag's keyword and arguments."""
    nodes: list[Node] = []
    for keyword, code in tokens:
        if keyword in end_tags:
            return nodes, keyword, code
        if keyword in ("", "="):
            nodes.append(
                Output(_parse_expression(code) if keyword else ast.Constant(code))
            )
        elif keyword == "if":
            nodes.append(_parse_conditional(code, tokens))
        elif keyword == "generation":
            nodes.append(Generation(_block(tokens, "endgeneration")[0]))
        elif keyword == "for" and (
            header := re.fullmatch(r"(\w+)\s+in\s(.+)", code, re.DOTALL)
        ):
            nodes.append(
                Loop(
                    header[1], _parse_expression(header[2]), _block(tokens, "endfor")[0]
                )
            )
        elif keyword == "set" and (
            header := re.fullmatch(r"(\w+)\s*=(.+)", code, re.DOTALL)
        ):
            nodes.append(Assignment(header[1], _parse_expression(header[2])))
        else:
            raise TemplateError(f"unexpected tag: {keyword} {code}")
    if end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return nodes, "", ""


def _parse_conditional(
    condition: str, tokens: Iterator[tuple[str, str]]
) -> Conditional:
    body, end_tag, code = _block(tokens, "elif", "else", "endif")
    if end_tag == "elif":
        return Conditional(
            _parse_expression(condition), body, [_parse_conditional(code, tokens)]
        )
    return Conditional(
        _parse_expression(condition),
        body,
        _block(tokens, "endif")[0] if end_tag == "else" else [],
    )


def _parse_expression(code: str) -> ast.expr:
    try:
        python_code = STRING_OR_FILTER_PATTERN.sub(_to_python_syntax, code)
        tree = _DesugarTransformer().visit(
            ast.parse(f"({python_code})", mode="eval").body
        )
    except SyntaxError as error:
        raise TemplateError(f"cannot read {code!r}") from error
    for node in ast.walk(tree):
        if not isinstance(node, ALLOWED_SYNTAX):
            raise TemplateError(f"{type(node).__name__} is not allowed in {code!r}")
        if (
            isinstance(node, ast.Call)
            and getattr(node.func, "id", None) not in FUNCTIONS
        ):
            raise TemplateError(
                f"only {', '.join(FUNCTIONS)} can be called, not {code!r}"
            )
    return tree


def _to_python_syntax(found: re.Match) -> str:
    """Rewrite a filter as a method call (same precedence), or escape the newlines in a string."""
    return (
        f" .{found['filter']}()" if found["filter"] else found[0].replace("\n", r"\n")
    )


class _DesugarTransformer(ast.NodeTransformer):
    """Rewrites filters, tests and lowercase literals as calls, comparisons and constants."""

    def visit(self, node: ast.AST) -> ast.AST:
        match node:
            case ast.Name(name) if name in LITERALS:
                return ast.Constant(LITERALS[name])
            case ast.Call(ast.Attribute(value, name), [], []):
                return ast.Call(ast.Name(name, ast.Load()), [self.visit(value)], [])
            case ast.Compare(value, [ast.Is() | ast.IsNot() as op], [ast.Name(test)]):
                if test in ("none", "defined"):
                    is_none = (test == "none") == isinstance(op, ast.Is)
                    comparison = ast.Eq() if is_none else ast.NotEq()
                    return ast.Compare(
                        self.visit(value), [comparison], [ast.Constant(None)]
                    )
        return self.generic_visit(node)
